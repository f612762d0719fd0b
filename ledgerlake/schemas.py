"""Document and bronze schemas.

Document schemas follow the JSON as fetched. Dates inside documents are read
as text and checked and converted explicitly, because the JSON reader accepts
partial dates such as ``"2020"``. Bronze schemas list required fields first in
``REQUIRED``; Spark cannot enforce NOT NULL on files, so writers test them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                         T.DateType(), T.TimestampType(), T.BooleanType())


# A value of a document that keeps its JSON type. Required texts are read this way, since
# the reader would turn a number or a list into text; so are optional values of other
# types, since a mistyped one must not reject the document.
V = T.VariantType()

def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One reported value inside a company-facts or company-concept document.
FACT_ENTRY = _struct(("val", D), ("accn", V), ("start", S), ("end", S), ("fy", V),
                     ("fp", S), ("form", S), ("filed", S), ("frame", S))
UNITS = T.MapType(S, T.ArrayType(FACT_ENTRY))
TAG = _struct(("label", S), ("description", S), ("units", UNITS))

COMPANY_FACTS_DOC = _struct(("cik", L), ("entityName", S),
                            ("facts", T.MapType(S, T.MapType(S, TAG))))
COMPANY_CONCEPT_DOC = _struct(("cik", L), ("taxonomy", S), ("tag", S), ("label", S),
                              ("description", S), ("entityName", S), ("units", UNITS))
FRAME_ENTRY = _struct(("accn", V), ("cik", L), ("entityName", V), ("start", S),
                      ("end", S), ("val", D))
FRAME_DOC = _struct(("taxonomy", S), ("tag", S), ("ccp", S), ("uom", S), ("label", S),
                    ("description", S), ("pts", V), ("data", T.ArrayType(FRAME_ENTRY)))
RECENT_FILINGS = _struct(("accessionNumber", V), ("form", V), ("filingDate", T.ArrayType(S)),
                         ("primaryDocument", V), ("primaryDocDescription", V))
SUBMISSIONS_DOC = _struct(("cik", S), ("name", S), ("tickers", V), ("exchanges", V), ("sic", S), ("sicDescription", S),
                          ("stateOfIncorporation", S), ("fiscalYearEnd", S),
                          ("filings", _struct(("recent", RECENT_FILINGS))))
TICKER_ENTRY = _struct(("cik_str", L), ("ticker", V), ("title", V))
TICKER_DOC = T.MapType(S, TICKER_ENTRY)

# Typed nested row of a company-facts document as exposed to users: dates typed.
TYPED_FACT_ENTRY = _struct(("val", D), ("accn", S), ("start", DT), ("end", DT), ("fy", I),
                           ("fp", S), ("form", S), ("filed", DT), ("frame", S))

# Bronze facts: one reported value per row, in bronze column order.
FACT_COLUMNS = ["cik", "taxonomy", "raw_tag", "unit", "value", "fy", "fp", "form", "frame",
                "accn", "start", "end", "filed"]
BRONZE_FACTS = _struct(("cik", L), ("taxonomy", S), ("raw_tag", S), ("unit", S), ("value", D),
                       ("fy", I), ("fp", S), ("form", S), ("frame", S), ("accn", S),
                       ("start", DT), ("end", DT), ("filed", DT))
BRONZE_FACTS_REQUIRED = ["cik", "taxonomy", "raw_tag", "unit", "value", "accn"]

# The nine columns that identify one fact across reloads.
FACT_IDENTITY = ["cik", "taxonomy", "raw_tag", "unit", "accn", "start", "end", "fp", "frame"]

BRONZE_SUBMISSIONS = _struct(("cik", S), ("name", S), ("tickers", S), ("exchanges", S),
                             ("sic", S), ("sic_description", S),
                             ("state_of_incorporation", S), ("fiscal_year_end", S))
BRONZE_SUBMISSIONS_REQUIRED = ["cik", "name"]

BRONZE_TICKERS = _struct(("cik", L), ("ticker", S), ("title", S))
BRONZE_TICKERS_REQUIRED = ["cik", "ticker", "title"]

CONCEPT_MAP = _struct(("raw_tag", S), ("taxonomy", S), ("standard_concept", S), ("sign", I),
                      ("notes", S), ("priority", I))

# Column types a table may gain through schema evolution.
EVOLVABLE_TYPES = (L, I, D, S, DT, B)

# The five standard concepts, in mart column order.
CONCEPTS = ["revenue", "net_income", "total_assets", "total_equity", "total_liabilities"]
RATIOS = ["net_margin", "roa", "roe", "debt_to_equity"]
METRICS = CONCEPTS + RATIOS + ["revenue_growth_yoy"]
