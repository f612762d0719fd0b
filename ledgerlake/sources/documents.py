"""Fetched JSON documents: typing, validation and flattening.

Documents arrive as rows of a response table (``response_id, endpoint, path,
cik, fetched_at, status, body``) or as files (see ``documents_from_files``).
Each body is parsed once with an explicit schema, on the executors, by the
built-in JSON reader; nested maps and lists are opened with generators. No
Python runs per row.

Validation is stricter than the JSON reader: it rejects malformed or
mistyped bodies, missing required fields, and present dates that are not
real ``yyyy-MM-dd`` dates (dates are read as text for that reason).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S
from ledgerlake.functions.text import join_list, numeric_cik

ENDPOINT_SCHEMAS = {
    "companyfacts": S.COMPANY_FACTS_DOC,
    "companyconcept": S.COMPANY_CONCEPT_DOC,
    "frames": S.FRAME_DOC,
    "submissions": S.SUBMISSIONS_DOC,
    "company_tickers": S.TICKER_DOC,
}

CORRUPT = "_corrupt_record"


class DocumentValidationError(ValueError):
    """Raised when fetched documents fail validation and no quarantine was chosen."""


# Parsing ------------------------------------------------------------------

def parse_body(body: Column, endpoint: str) -> Column:
    """Parse a body with the endpoint's schema.

    Struct documents carry the corrupt-record column: set when the text is
    not well-formed JSON or a value has the wrong type.
    """
    schema = ENDPOINT_SCHEMAS[endpoint]
    if isinstance(schema, T.StructType):
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
        return F.from_json(body, schema, {"mode": "PERMISSIVE",
                                          "columnNameOfCorruptRecord": CORRUPT})
    return F.from_json(body, schema, {"mode": "PERMISSIVE"})


def to_date(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd")


def _bad_date(text: Column) -> Column:
    """A present date that is not a real yyyy-MM-dd date."""
    return text.isNotNull() & (~text.rlike(r"^\d{4}-\d{2}-\d{2}$") | to_date(text).isNull())


def _first_reason(*pairs: tuple[Column, str]) -> Column:
    """The message of the first condition that holds, else NULL."""
    expr = None
    for cond, msg in pairs:
        expr = F.when(cond, F.lit(msg)) if expr is None else expr.when(cond, F.lit(msg))
    return expr


def _not_text(value: Column) -> Column:
    """Whether a required text is missing, NULL or of another JSON type."""
    return value.isNull() | (F.schema_of_variant(value) != "STRING")


def _as(value: Column, type_name: str) -> Column:
    """A value kept with its JSON type as ``type_name``, NULL where it has another."""
    return F.try_variant_get(value, "$", type_name)


def _entry_problem(e: Column) -> Column:
    return (e.isNull() | e["val"].isNull() | _not_text(e["accn"]) | _bad_date(e["start"])
            | _bad_date(e["end"]) | _bad_date(e["filed"]))


def _units_problem(units: Column) -> Column:
    """A NULL units map, a NULL list, or an entry with a missing field or bad date."""
    return units.isNull() | F.exists(
        F.map_values(units), lambda a: a.isNull() | F.exists(a, _entry_problem))


def _companyfacts_reason(doc: Column) -> Column:
    tags_bad = F.exists(F.map_values(doc["facts"]), lambda tx: tx.isNull() | F.exists(
        F.map_values(tx), lambda t: t.isNull() | _units_problem(t["units"])))
    return _first_reason(
        (doc.isNull() | doc[CORRUPT].isNotNull(), "malformed or mistyped JSON"),
        (doc["cik"].isNull(), "missing cik"),
        (doc["entityName"].isNull(), "missing entityName"),
        (doc["facts"].isNull(), "missing facts"),
        (tags_bad, "missing units, val or accn, or a bad date in an entry"))


def _companyconcept_reason(doc: Column) -> Column:
    return _first_reason(
        (doc.isNull() | doc[CORRUPT].isNotNull(), "malformed or mistyped JSON"),
        (doc["cik"].isNull(), "missing cik"),
        (doc["taxonomy"].isNull(), "missing taxonomy"),
        (doc["tag"].isNull(), "missing tag"),
        (doc["entityName"].isNull(), "missing entityName"),
        (_units_problem(doc["units"]), "missing units, val or accn, or a bad date in an entry"))


def _frames_reason(doc: Column) -> Column:
    def entry_bad(e):
        return (e.isNull() | _not_text(e["accn"]) | e["cik"].isNull() | _not_text(e["entityName"])
                | e["val"].isNull() | _bad_date(e["start"]) | _bad_date(e["end"]))
    return _first_reason(
        (doc.isNull() | doc[CORRUPT].isNotNull(), "malformed or mistyped JSON"),
        (doc["taxonomy"].isNull(), "missing taxonomy"),
        (doc["tag"].isNull(), "missing tag"),
        (doc["ccp"].isNull(), "missing ccp"),
        (doc["uom"].isNull(), "missing uom"),
        (doc["data"].isNull(), "missing data"),
        (F.exists(doc["data"], entry_bad), "missing accn, cik, entityName or val, or a bad date"))


def _submissions_reason(doc: Column) -> Column:
    dates = doc["filings"]["recent"]["filingDate"]
    return _first_reason(
        (doc.isNull() | doc[CORRUPT].isNotNull(), "malformed or mistyped JSON"),
        (doc["cik"].isNull(), "missing cik"),
        (doc["name"].isNull(), "missing name"),
        (F.coalesce(F.exists(dates, _bad_date), F.lit(False)), "bad filingDate"))


def _company_tickers_reason(doc: Column) -> Column:
    def entry_bad(k, e):
        return e.isNull() | e["cik_str"].isNull() | _not_text(e["ticker"]) | _not_text(e["title"])
    return _first_reason(
        (doc.isNull(), "malformed or mistyped JSON"),
        (F.size(F.map_filter(doc, entry_bad)) > 0, "missing cik_str, ticker or title"))


_REASONS = {
    "companyfacts": _companyfacts_reason,
    "companyconcept": _companyconcept_reason,
    "frames": _frames_reason,
    "submissions": _submissions_reason,
    "company_tickers": _company_tickers_reason,
}


# Required text fields at the top of a document.
_TEXT_FIELDS = {"companyfacts": ["entityName"], "frames": ["taxonomy", "tag", "ccp", "uom"],
                "companyconcept": ["taxonomy", "tag", "entityName"], "submissions": ["cik", "name"]}


def _whole_body(body: Column) -> Column:
    """The body as the only element of a JSON list; NULL if it is no JSON.

    The JSON reader stops after the first document and takes quotes and numbers
    loosely; the variant parser does neither.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))


def _body_reason(whole: Column, endpoint: str) -> Column:
    """Why a body isn't one JSON document with text where text is required, or NULL."""
    def is_text(name: str) -> Column:
        value = F.try_variant_get(whole, f"$[0].{name}", "variant")
        return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))
    mistyped = [(~is_text(name), f"{name} is not text") for name in _TEXT_FIELDS.get(endpoint, [])]
    return _first_reason((whole.isNull() | F.try_variant_get(whole, "$[1]", "variant").isNotNull(),
                          "not one JSON document"), *mistyped)


def _parse_once(rows: DataFrame, keep: list[str], parsed: dict[str, Column]) -> DataFrame:
    """Attach parsed columns behind a generator.

    Filters on the parsed values cannot be pushed below a generator, so each
    body is parsed exactly once however often the checks refer to it.
    """
    packed = F.struct(*[c.alias(name) for name, c in parsed.items()])
    return rows.select(*keep, F.inline(F.array(packed)))


def validate_documents(responses: DataFrame, *also: str) -> DataFrame:
    """Verdict for every status-200 response: ``response_id, endpoint, valid, reason``.

    One pass over the table: each row is parsed only with its own endpoint's
    schema. An unknown endpoint is rejected. ``also`` names columns of the response
    to keep at the end.
    """
    ok = responses.where(F.col("status") == 200)
    parsed = _parse_once(ok, ["response_id", "endpoint", *also], {
        f"_doc_{ep}": F.when(F.col("endpoint") == ep, parse_body(F.col("body"), ep))
        for ep in _REASONS} | {"_whole": _whole_body(F.col("body"))})
    reason = F.lit("unknown endpoint")
    for endpoint, check in reversed(list(_REASONS.items())):
        reason = F.when(F.col("endpoint") == endpoint,
                        F.coalesce(check(F.col(f"_doc_{endpoint}")),
                                   _body_reason(F.col("_whole"), endpoint))).otherwise(reason)
    return parsed.select("response_id", "endpoint", reason.isNull().alias("valid"),
                         reason.alias("reason"), *also)


REJECTED_COLUMNS = ["response_id", "endpoint", "path", "fetched_at", "reason", "body"]


def rejected_documents(responses: DataFrame) -> DataFrame:
    """Rejected status-200 responses of every endpoint, with their reason and body."""
    verdicts = validate_documents(responses, "path", "fetched_at", "body")
    return verdicts.where(~F.col("valid")).select(*REJECTED_COLUMNS)


def checked_documents(responses: DataFrame, endpoint: str) -> DataFrame:
    """Status-200 responses of one endpoint with the parsed ``doc`` and ``reason``."""
    rows = responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200))
    parsed = _parse_once(rows, ["response_id", "endpoint", "path", "fetched_at", "body"],
                         {"doc": parse_body(F.col("body"), endpoint),
                          "_whole": _whole_body(F.col("body"))})
    return parsed.withColumn("reason", F.coalesce(_REASONS[endpoint](F.col("doc")),
                                                  _body_reason(F.col("_whole"), endpoint))).drop("_whole")


def split_documents(responses: DataFrame, endpoint: str) -> tuple[DataFrame, DataFrame]:
    """(valid documents with ``doc``, rejected rows with their reason and body)."""
    checked = checked_documents(responses, endpoint)
    valid = checked.where(F.col("reason").isNull()).drop("reason", "body")
    rejected = checked.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)
    return valid, rejected


def enforce_valid(responses: DataFrame, endpoint: str, on_reject: str = "raise",
                  quarantine_path: str | None = None) -> DataFrame:
    """Valid documents of one endpoint; rejected ones raise or go to quarantine.

    ``on_reject='raise'`` fails when any document is rejected, naming a few;
    ``'quarantine'`` appends rejected rows to ``quarantine_path`` (Parquet).
    """
    valid, rejected = split_documents(responses, endpoint)
    if on_reject == "raise":
        bad = rejected.select("response_id", "reason").limit(5).collect()
        if bad:
            raise DocumentValidationError(
                "rejected documents: " + "; ".join(f"{r.response_id}: {r.reason}" for r in bad))
    elif on_reject == "quarantine":
        if quarantine_path is None:
            raise ValueError("quarantine_path is required with on_reject='quarantine'")
        rejected.write.mode("append").parquet(quarantine_path)
    elif on_reject != "skip":
        raise ValueError(f"unknown on_reject: {on_reject!r}")
    return valid


def documents_from_files(spark: SparkSession, path: str, endpoint: str) -> DataFrame:
    """Read one JSON document per file into the response-table shape.

    ``response_id`` is a hash of the file path; ``status`` is 200.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"))
    return files.select(F.xxhash64("path").alias("response_id"), F.lit(endpoint).alias("endpoint"),
                        "path", F.lit(None).cast("bigint").alias("cik"), "fetched_at",
                        F.lit(200).alias("status"), "body")


# Readers ------------------------------------------------------------------

def _typed_entry(e: Column) -> Column:
    return F.struct(e["val"].alias("val"), _as(e["accn"], "string").alias("accn"),
                    to_date(e["start"]).alias("start"), to_date(e["end"]).alias("end"),
                    _as(e["fy"], "int").alias("fy"), e["fp"].alias("fp"), e["form"].alias("form"),
                    to_date(e["filed"]).alias("filed"), e["frame"].alias("frame"))


def _valid(responses: DataFrame, endpoint: str) -> DataFrame:
    checked = checked_documents(responses, endpoint)
    return checked.where(F.col("reason").isNull()).drop("reason", "body")


def read_company_facts(responses: DataFrame) -> DataFrame:
    """One typed nested row per valid company-facts document (repeats kept)."""
    docs = _valid(responses, "companyfacts")
    facts = F.transform_values(F.col("doc.facts"), lambda _tx, tags: F.transform_values(
        tags, lambda _tag, t: F.struct(
            t["label"].alias("label"), t["description"].alias("description"),
            F.transform_values(t["units"], lambda _u, arr: F.transform(arr, _typed_entry))
            .alias("units"))))
    return docs.select("response_id", F.col("doc.cik").alias("cik"),
                       F.col("doc.entityName").alias("entity_name"), facts.alias("facts"))


FLAT_COLUMNS = ["response_id", "cik", "taxonomy", "raw_tag", "unit", "value", "fy", "fp",
                "form", "frame", "accn", "start", "end", "filed"]


def _flat_entries(df: DataFrame, keep: list[str]) -> DataFrame:
    """``entries`` (array of raw entries) to one row per entry in the fact shape."""
    rows = df.select(*keep, F.explode("entries").alias("e"))
    return rows.select(
        *keep, F.col("e.val").alias("value"), _as(F.col("e.fy"), "int").alias("fy"),
        F.col("e.fp").alias("fp"), F.col("e.form").alias("form"),
        F.col("e.frame").alias("frame"), _as(F.col("e.accn"), "string").alias("accn"),
        to_date(F.col("e.start")).alias("start"), to_date(F.col("e.end")).alias("end"),
        to_date(F.col("e.filed")).alias("filed"))


def flatten_valid_company_facts(valid_docs: DataFrame,
                                extra: tuple[str, ...] = ()) -> DataFrame:
    """Flatten already validated documents (with ``doc``); keeps ``extra`` columns."""
    keep = ["response_id", *extra]
    by_tax = valid_docs.select(*keep, F.col("doc.cik").alias("cik"),
                               F.explode("doc.facts").alias("taxonomy", "tags"))
    by_tag = by_tax.select(*keep, "cik", "taxonomy", F.explode("tags").alias("raw_tag", "t"))
    by_unit = by_tag.select(*keep, "cik", "taxonomy", "raw_tag",
                            F.explode("t.units").alias("unit", "entries"))
    flat = _flat_entries(by_unit, [*keep, "cik", "taxonomy", "raw_tag", "unit"])
    return flat.select(*FLAT_COLUMNS, *extra)


def flatten_company_facts(responses: DataFrame) -> DataFrame:
    """One row per reported value of every valid company-facts document.

    Map keys become ``taxonomy``, ``raw_tag`` and ``unit``; ``val`` becomes
    ``value``. Labels and the entity name are dropped; empty containers give
    no rows; repeated entries and fetches stay repeated.
    """
    return flatten_valid_company_facts(_valid(responses, "companyfacts"))


def read_company_concept(responses: DataFrame, cik: int | None = None, tag: str | None = None,
                         taxonomy: str = "us-gaap") -> DataFrame:
    """Company-concept documents in the flattened fact shape, filtered by the arguments."""
    docs = _valid(responses, "companyconcept")
    cond = F.col("doc.taxonomy") == taxonomy
    if cik is not None:
        cond = cond & (F.col("doc.cik") == cik)
    if tag is not None:
        cond = cond & (F.col("doc.tag") == tag)
    docs = docs.where(cond)
    by_unit = docs.select("response_id", F.col("doc.cik").alias("cik"),
                          F.col("doc.taxonomy").alias("taxonomy"),
                          F.col("doc.tag").alias("raw_tag"),
                          F.explode("doc.units").alias("unit", "entries"))
    return _flat_entries(by_unit, ["response_id", "cik", "taxonomy", "raw_tag", "unit"]).select(
        *FLAT_COLUMNS)


def frame_rows(responses: DataFrame, tag: str | None = None, ccp: str | None = None,
               uom: str = "USD", taxonomy: str = "us-gaap") -> DataFrame:
    """``read_frames`` plus ``position``, the element's index in its document's data."""
    docs = _valid(responses, "frames")
    cond = (F.col("doc.uom") == uom) & (F.col("doc.taxonomy") == taxonomy)
    if tag is not None:
        cond = cond & (F.col("doc.tag") == tag)
    if ccp is not None:
        cond = cond & (F.col("doc.ccp") == ccp)
    rows = docs.where(cond).select("response_id", "doc",
                                   F.posexplode("doc.data").alias("position", "e"))
    return rows.select(
        "response_id", F.col("doc.taxonomy").alias("taxonomy"), F.col("doc.tag").alias("tag"),
        F.col("doc.ccp").alias("ccp"), F.col("doc.uom").alias("uom"),
        F.col("doc.label").alias("label"), _as(F.col("doc.pts"), "int").alias("pts"),
        _as(F.col("e.accn"), "string").alias("accn"), F.col("e.cik").alias("cik"),
        _as(F.col("e.entityName"), "string").alias("entity_name"), to_date(F.col("e.start")).alias("start"),
        to_date(F.col("e.end")).alias("end"), F.col("e.val").alias("val"), "position")


def read_frames(responses: DataFrame, tag: str | None = None, ccp: str | None = None,
                uom: str = "USD", taxonomy: str = "us-gaap") -> DataFrame:
    """One row per element of every matching frame document, header beside it.

    Frame rows carry no fiscal year, period, form or filing date; ``start``
    is NULL for instants. Empty data gives no rows.
    """
    return frame_rows(responses, tag, ccp, uom, taxonomy).drop("position")


def _list(value: Column) -> Column:
    """An optional list of texts; absent, NULL or mistyped ones become empty."""
    return F.coalesce(_as(value, "array<string>"), F.array().cast("array<string>"))


def read_submissions_docs(responses: DataFrame) -> DataFrame:
    """Valid submissions documents with the parsed ``doc`` kept for further readers."""
    return _valid(responses, "submissions")


def read_submissions(responses: DataFrame, *also: str) -> DataFrame:
    """Issuer metadata with snake-case names; absent or NULL lists become empty.

    ``also`` names columns of the response to keep at the end.
    """
    docs = read_submissions_docs(responses)
    return docs.select(
        "response_id", F.col("doc.cik").alias("cik"), F.col("doc.name").alias("name"),
        _list(F.col("doc.tickers")).alias("tickers"),
        _list(F.col("doc.exchanges")).alias("exchanges"),
        F.col("doc.sic").alias("sic"), F.col("doc.sicDescription").alias("sic_description"),
        F.col("doc.stateOfIncorporation").alias("state_of_incorporation"),
        F.col("doc.fiscalYearEnd").alias("fiscal_year_end"), *also)


def join_listing_lists(submissions: DataFrame) -> DataFrame:
    """Ticker and exchange lists as comma-joined text; an empty list gives NULL."""
    return submissions.select("response_id", "cik", join_list(F.col("tickers")).alias("tickers"),
                              join_list(F.col("exchanges")).alias("exchanges"))


def recent_filings(responses: DataFrame, *also: str) -> DataFrame:
    """One row per position of the five parallel filing arrays, padded with NULLs.

    ``also`` names columns of the response to keep at the end.
    """
    docs = read_submissions_docs(responses)
    recent = F.col("doc.filings.recent")
    zipped = F.arrays_zip(
        _list(recent["accessionNumber"]).alias("accession_number"),
        _list(recent["form"]).alias("form"),
        F.coalesce(recent["filingDate"], F.array().cast("array<string>")).alias("filing_date"),
        _list(recent["primaryDocument"]).alias("primary_document"),
        _list(recent["primaryDocDescription"]).alias("primary_doc_description"))
    rows = docs.select("response_id", numeric_cik(F.col("doc.cik")).alias("cik"), *also,
                       F.posexplode(zipped).alias("position", "f"))
    return rows.select(
        "response_id", "cik", F.col("position").cast("int").alias("position"),
        F.col("f.accession_number").alias("accession_number"), F.col("f.form").alias("form"),
        to_date(F.col("f.filing_date")).alias("filing_date"),
        F.col("f.primary_document").alias("primary_document"),
        F.col("f.primary_doc_description").alias("primary_doc_description"), *also)


def read_ticker_map(responses: DataFrame) -> DataFrame:
    """Ticker-directory documents to rows: key, its numeric position, cik, ticker, title."""
    docs = _valid(responses, "company_tickers")
    rows = docs.select("response_id", F.explode("doc").alias("entry_key", "e"))
    return rows.select("response_id", "entry_key",
                       F.col("entry_key").try_cast("bigint").alias("position"),
                       F.col("e.cik_str").alias("cik"), _as(F.col("e.ticker"), "string").alias("ticker"),
                       _as(F.col("e.title"), "string").alias("title"))
