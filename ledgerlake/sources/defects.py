"""Where rejected documents go wrong: every defect with its place in the JSON.

Validation runs on all documents and stays on the JVM. Only the rejected ones, a small
part, are walked here in Python, where a place can be named whatever its depth.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.documents import rejected_documents

# The walk travels to the executors whole, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What each kind of document must look like. A dict is an object whose keys are given, a
# list one whose elements all look alike, and a tuple an object with any keys whose values
# look alike. Names ending in '?' may be absent or NULL; 'date' values always may.
_FACT = {"val": "number", "accn": "text", "start": "date", "end": "date", "filed": "date"}
_UNITS = ([_FACT],)
SHAPES = {
    "companyfacts": {"cik": "integer", "entityName": "text", "facts": (({"units": _UNITS},),)},
    "companyconcept": {"cik": "integer", "taxonomy": "text", "tag": "text", "entityName": "text",
                       "units": _UNITS},
    "frames": {"taxonomy": "text", "tag": "text", "ccp": "text", "uom": "text",
               "data": [{"accn": "text", "cik": "integer", "entityName": "text", "val": "number",
                         "start": "date", "end": "date"}]},
    "submissions": {"cik": "text", "name": "text",
                    "filings?": {"recent?": {"filingDate?": ["date"]}}},
    "company_tickers": ({"cik_str": "integer", "ticker": "text", "title": "text"},),
}


def _is_date(value) -> bool:
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return False
    try:
        return bool(dt.date.fromisoformat(value))
    except ValueError:
        return False


def _has_type(value, kind: str) -> bool:
    """Whether a value is text or a number; a quoted number counts as a number."""
    if kind == "text":
        return isinstance(value, str)
    number = r"\s*-?[0-9]+\s*" if kind == "integer" else r"\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*"
    if isinstance(value, str):
        return re.fullmatch(number, value) is not None
    return isinstance(value, int if kind == "integer" else (int, float)) and not isinstance(value, bool)


def _defects(value, shape, place: tuple[str, ...]) -> Iterator[tuple[str, str]]:
    """(location, defect) of everything wrong with ``value``, in document order."""
    here = ".".join(place)
    if shape == "date":
        if value is not None and not _is_date(value):
            yield here, "date"
    elif value is None:
        yield here, "missing"
    elif isinstance(shape, str):
        if not _has_type(value, shape):
            yield here, "type"
    elif not isinstance(value, list if isinstance(shape, list) else dict):
        yield here, "type"
    elif isinstance(shape, dict):
        for name, part in shape.items():
            key = name.rstrip("?")
            if key == name or value.get(key) is not None:
                yield from _defects(value.get(key), part, (*place, key))
    else:
        parts = enumerate(value) if isinstance(shape, list) else value.items()
        for key, part in parts:
            yield from _defects(part, shape[0], (*place, str(key)))


def _unique_keys(pairs: list[tuple]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON")


def body_defects(endpoint: str, body: str) -> list[tuple[str, str]]:
    """Every defect of one body as (location, defect).

    Defects are 'json' (not one JSON document; the only one then), 'missing', 'type' and
    'date'. Nothing inside a missing or mistyped value is reported. A document of an
    unknown endpoint has no shape to depart from.
    """
    try:
        document = json.loads(body, object_pairs_hook=_unique_keys, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return [("", "json")]
    return list(_defects(document, SHAPES[endpoint], ())) if endpoint in SHAPES else []


def document_defects(responses: DataFrame) -> DataFrame:
    """One row per defect of the rejected status-200 responses of every endpoint.

    ``location`` joins the keys and list positions that lead to the defect with '.';
    it is empty for the body itself. Valid documents give no rows.
    """
    walk = F.udf(body_defects, "array<struct<location string, defect string>>", useArrow=False)
    found = rejected_documents(responses).withColumn("found", walk("endpoint", "body"))
    return found.select("response_id", "endpoint", F.inline("found"))
