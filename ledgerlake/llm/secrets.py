"""Credentials in whole texts: known patterns, and random strings that no pattern names.

Two Markov models of successive characters are trained on labelled samples: one
on values that the patterns mark as secrets, one on ordinary words and
identifiers. A long string that no pattern has matched is reported as ``random``
if its log-likelihood under the first model exceeds that under the second by
``LEAST_EVIDENCE`` and by ``PER_CHARACTER`` for each character.

Secrets may be rare, so their sample is drawn from the documents that have some.
All texts are searched before the models are trained; what the patterns match
and the strings still to be judged are stored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored
from ledgerlake.llm.words import list_array

#: The kinds with patterns, in the order in which they are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{14,}"), re.compile(r"[0-9a-f]{16,}")
KEYWORDS = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
KINDS = ["assign", "access", "hex", "random"]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Ordinary words and identifiers: letters, with a few digits at the end at most.
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z_-]{2,}[0-9]{0,4}(?![A-Za-z0-9+/_=-])")
LEAST_EVIDENCE, PER_CHARACTER = 12.0, 0.6
#: Documents that train each of the models, at most.
SAMPLE = 20_000

SPANS = "array<struct<kind:string,start:int,end:int>>"
FOUND = "array<struct<kind:string,start:int,end:int,value:string>>"
_CODES = np.full(128, 66)
for _k, _c in enumerate("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_="):
    _CODES[ord(_c)] = _k


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``start, kind, end, value`` of every match of a pattern, by start and then kind."""
    spans = []
    if KEYWORDS.search(text):
        spans += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(spans)


def _steps(value: str) -> np.ndarray:
    codes = _CODES[np.frombuffer(value.encode("ascii", "replace"), np.uint8)]
    return codes[:-1] * 67 + codes[1:]


def _words(text: str) -> list[str]:
    """Ordinary words outside all matches of patterns."""
    taken = {i for start, _, end, _ in pattern_spans(text) for i in range(start, end)}
    return [m[0] for m in WORD.finditer(text) if not taken or m.start() not in taken and m.end() - 1 not in taken]


def _count(strings_of):
    """How often each step between characters occurs in the strings of the first column's values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(67 * 67, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value and (strings := strings_of(value)):
                    counts += np.bincount(np.concatenate([_steps(s) for s in strings]), minlength=67 * 67)
        step = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"step": pa.array(step, pa.int32()), "n": pa.array(counts[step])})
    return run


def _steps_in_sample(rows: DataFrame, column: F.Column, strings_of) -> np.ndarray:
    """The counts of ``_count`` over the rows of ``SAMPLE`` ids at most."""
    picked = rows.select("doc").where("doc IS NOT NULL").distinct().orderBy(F.xxhash64("doc"), "doc").limit(SAMPLE)
    steps = (rows.join(F.broadcast(picked), "doc", "left_semi").select(column)
             .mapInArrow(_count(strings_of), "step int, n long").groupBy("step").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(67 * 67)
    counts[steps["step"]] = steps["n"]
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """For each step between characters: log-odds of random strings against ordinary ones."""
    steps = counts.reshape(2, 67, 67) + 0.5
    rates = np.log(steps / steps.sum(2, keepdims=True))
    return (rates[1] - rates[0]).reshape(-1)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text what the patterns match, and as ``random`` every long string that they don't."""
    for batch in batches:
        found, bounds = [], [0]
        for text in batch.column(1).to_pylist():
            known = pattern_spans(text or "")
            found += sorted(known + [(m.start(), 3, m.end(), m[0]) for m in CANDIDATE.finditer(text or "")
                                     if not any(start < m.end() and m.start() < end for start, _, end, _ in known)])
            bounds.append(len(found))
        start, kind, end, value = zip(*found, strict=True) if found else ((), (), (), ())
        spans = pa.StructArray.from_arrays([pa.array([KINDS[k] for k in kind], pa.string()), pa.array(start, pa.int32()),
                                            pa.array(end, pa.int32()), pa.array(value, pa.string())],
                                           ["kind", "start", "end", "value"])
        yield pa.RecordBatch.from_arrays([batch.column(0), list_array(spans, np.array(bounds))], names=["doc", "found"])


def _judge(ratios: np.ndarray | None):
    """Leaves of the ``random`` strings those that look like secrets; without ratios none."""
    def secret(kind: str, value: str) -> bool:
        return kind != "random" or ratios is not None and (
            ratios[_steps(value)].sum() >= max(LEAST_EVIDENCE, PER_CHARACTER * len(value)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = batch.column(1).flatten(), batch.column(1).value_lengths().to_numpy()
            kept = np.array([secret(k, v) for k, v in zip(found.field("kind").to_pylist(), found.field("value").to_pylist(),
                                                          strict=True)], bool)
            bounds = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(sizes))]
            names = ["kind", "start", "end"]
            spans = pa.StructArray.from_arrays([found.field(n).filter(pa.array(kept)) for n in names], names)
            yield pa.RecordBatch.from_arrays([batch.column(0), list_array(spans, bounds)], names=["doc", "spans"])
    return run


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``spans`` (kind, start, end; code points, end exclusive), by start.

    ``assign`` spans reach from the keyword to the end of the value. Spans of
    different patterns may overlap; ``random`` ones overlap none. NULL and empty
    texts have no spans. Without any secret to learn from, only patterns count.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    found = stored(texts.mapInArrow(_search, f"doc {kind}, found {FOUND}"))
    values = F.filter("found", lambda s: s["kind"] != "random")["value"].alias("values")
    secrets = _steps_in_sample(found.where(F.exists("found", lambda s: s["kind"] != "random")), values, list)
    ratios = None
    if secrets.any() and (words := _steps_in_sample(texts, F.col("text"), _words)).any():
        ratios = log_ratios(np.stack([words, secrets]))
    return found.mapInArrow(_judge(ratios), f"doc {kind}, spans {SPANS}").withColumnRenamed("doc", id_col)
