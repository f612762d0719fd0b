"""End-to-end jobs composed from the operators: the mart build and the ingest."""
