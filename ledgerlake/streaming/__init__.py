"""Structured Streaming jobs: ingest as responses arrive, keep the annual mart
current as bronze loads arrive, and watch for new filings.

All sinks are ``foreachBatch`` writes keyed by the micro-batch id: a batch
that is re-run after a failure overwrites its own partition, so restarts
from the checkpoint neither lose nor repeat rows.
"""
