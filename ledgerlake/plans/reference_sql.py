"""Reference SQL (DuckDB dialect) stating what the mart queries return.

Each constant is a complete query over views named after the landed tables
(``company_facts``, ``submissions``, ``concept_map``, ``ticker_map``,
``universe_requests``, ``daily_prices``). Tests run them in DuckDB and compare
with the Spark results; they are statements of the semantics, not a second
implementation the library uses.
"""

# Newest landed version of every fact identity.
_CURRENT_FACTS = """
current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (
      PARTITION BY cik, taxonomy, raw_tag, unit, accn, "start", "end", fp, frame
      ORDER BY loaded_at DESC NULLS LAST, filed DESC NULLS LAST, value DESC NULLS LAST,
               fy DESC NULLS LAST, form DESC NULLS LAST) AS rn
    FROM company_facts f) WHERE rn = 1)"""

_NORMALIZED = _CURRENT_FACTS + """,
normalized AS (
  SELECT c.cik, c.fy AS fiscal_year, c.fp AS fiscal_period, c.form, c.unit,
         c.accn AS accession_number, c.filed AS filed_date, c."start" AS period_start,
         c."end" AS period_end, c.raw_tag, m.standard_concept, c.value * m.sign AS value,
         m.priority
  FROM current_facts c JOIN concept_map m ON c.raw_tag = m.raw_tag AND c.taxonomy = m.taxonomy)"""

_AUTHORITATIVE = _NORMALIZED + """,
authoritative AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT n.*, row_number() OVER (
      PARTITION BY cik, fiscal_year, fiscal_period, standard_concept
      ORDER BY (unit = 'USD') DESC NULLS LAST, filed_date DESC NULLS LAST,
               accession_number DESC NULLS LAST, period_end DESC NULLS LAST,
               period_start ASC NULLS LAST, priority ASC NULLS LAST, raw_tag ASC NULLS LAST,
               unit ASC NULLS LAST, form ASC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM normalized n
    WHERE fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL) WHERE rn = 1)"""

_DIM = """
staged_submissions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(trim(s.cik) AS BIGINT) AS cik_n, s.*, row_number() OVER (
      PARTITION BY TRY_CAST(trim(s.cik) AS BIGINT)
      ORDER BY loaded_at DESC NULLS LAST, name DESC NULLS LAST, tickers DESC NULLS LAST) AS rn
    FROM submissions s) WHERE rn = 1),
dim AS (
  SELECT md5(CAST(cik_n AS VARCHAR) || '-1900-01-01') AS company_key, cik_n AS cik,
         NULLIF(split_part(tickers, ',', 1), '') AS ticker, name, sic,
         sic_description AS industry, fiscal_year_end, state_of_incorporation AS state,
         DATE '1900-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, TRUE AS is_current
  FROM staged_submissions)"""

SCAN_BRONZE_SQL = "WITH" + _CURRENT_FACTS + """
SELECT lower(sha1(concat_ws('|', CASE WHEN cik <> 0 THEN CAST(cik AS VARCHAR) ELSE '' END,
         coalesce(taxonomy, ''), coalesce(raw_tag, ''), coalesce(unit, ''), coalesce(accn, ''),
         coalesce(CAST("start" AS VARCHAR), ''), coalesce(CAST("end" AS VARCHAR), ''),
         coalesce(fp, ''), coalesce(frame, '')))) AS fact_id,
       cik, taxonomy, raw_tag, unit, value, fy, fp, form, frame, accn, "start", "end", filed,
       loaded_at
FROM current_facts"""

NORMALIZED_CONCEPTS_SQL = "WITH" + _NORMALIZED + "\nSELECT * FROM normalized"

AUTHORITATIVE_FACTS_SQL = "WITH" + _AUTHORITATIVE + """
SELECT cik, fiscal_year, fiscal_period, standard_concept, unit, value, form, period_start,
       period_end, filed_date, raw_tag, accession_number
FROM authoritative"""

DIM_COMPANY_SQL = "WITH" + _DIM + "\nSELECT * FROM dim"

FCT_FINANCIALS_SQL = "WITH" + _AUTHORITATIVE + "," + _DIM + """
SELECT md5(concat_ws('-', CAST(a.cik AS VARCHAR), CAST(a.fiscal_year AS VARCHAR),
                     a.fiscal_period, a.standard_concept)) AS financial_key,
       a.cik, d.company_key, a.fiscal_year, a.fiscal_period, a.standard_concept, a.unit,
       a.value, a.form, a.period_start, a.period_end, a.filed_date
FROM authoritative a LEFT JOIN dim d ON a.cik = d.cik"""

LIST_COMPANIES_SQL = "WITH" + _DIM + """
SELECT CAST(row_number() OVER (ORDER BY ticker ASC NULLS LAST, cik) AS INTEGER) AS position,
       cik, ticker, name
FROM dim WHERE is_current"""

MIXED_UNIT_RATIOS_SQL = "WITH" + _AUTHORITATIVE + """
SELECT cik, fiscal_year, list_sort(list(DISTINCT unit)) AS units
FROM authoritative WHERE fiscal_period = 'FY' AND unit IS NOT NULL
GROUP BY cik, fiscal_year HAVING count(DISTINCT unit) > 1"""

STAGE_SUBMISSIONS_SQL = "WITH" + _DIM + """
SELECT cik_n AS cik, name AS company_name, NULLIF(split_part(tickers, ',', 1), '')
         AS primary_ticker,
       NULLIF(split_part(exchanges, ',', 1), '') AS primary_exchange, tickers, exchanges, sic,
       sic_description, state_of_incorporation, fiscal_year_end
FROM staged_submissions"""

STAGE_TICKER_MAP_SQL = """
SELECT cik_str AS cik, upper(ticker) AS ticker, title AS company_title FROM ticker_map"""

STAGE_FACTS_SQL = "WITH" + _CURRENT_FACTS + """
SELECT cik, taxonomy, raw_tag, unit, value, fy AS fiscal_year, fp AS fiscal_period, form, frame,
       accn AS accession_number, "start" AS period_start, "end" AS period_end,
       filed AS filed_date
FROM current_facts"""

FACT_IDENTITY_SQL = """
SELECT lower(sha1(concat_ws('|', CASE WHEN cik <> 0 THEN CAST(cik AS VARCHAR) ELSE '' END,
         coalesce(taxonomy, ''), coalesce(raw_tag, ''), coalesce(unit, ''), coalesce(accn, ''),
         coalesce(CAST("start" AS VARCHAR), ''), coalesce(CAST("end" AS VARCHAR), ''),
         coalesce(fp, ''), coalesce(frame, '')))) AS fact_id,
       cik, taxonomy, raw_tag, unit, accn, "start", "end", fp, frame
FROM (SELECT DISTINCT cik, taxonomy, raw_tag, unit, accn, "start", "end", fp, frame
      FROM company_facts)"""

CONCEPT_FOR_TAG_SQL = """
SELECT t.raw_tag, m.standard_concept
FROM (SELECT DISTINCT raw_tag FROM company_facts) t
LEFT JOIN (SELECT raw_tag, min(standard_concept) AS standard_concept FROM concept_map
           GROUP BY raw_tag) m ON t.raw_tag = m.raw_tag"""

CANDIDATE_TAGS_SQL = "SELECT DISTINCT raw_tag FROM concept_map"

LOAD_CONCEPT_MAP_SQL = """
SELECT raw_tag, taxonomy, standard_concept, sign, notes, priority FROM concept_map"""

UNMAPPED_REVENUE_TAGS_SQL = """
SELECT DISTINCT raw_tag, 'us-gaap' AS taxonomy FROM company_facts f
WHERE taxonomy = 'us-gaap' AND contains(lower(raw_tag), 'revenue')
  AND NOT EXISTS (SELECT 1 FROM concept_map m WHERE m.raw_tag = f.raw_tag
                  AND m.taxonomy = 'us-gaap' AND m.standard_concept = 'revenue')"""

BRONZE_DUPLICATE_FACTS_SQL = """
SELECT lower(sha1(concat_ws('|', CASE WHEN cik <> 0 THEN CAST(cik AS VARCHAR) ELSE '' END,
         coalesce(taxonomy, ''), coalesce(raw_tag, ''), coalesce(unit, ''), coalesce(accn, ''),
         coalesce(CAST("start" AS VARCHAR), ''), coalesce(CAST("end" AS VARCHAR), ''),
         coalesce(fp, ''), coalesce(frame, '')))) AS fact_id,
       cik, count(*) AS rows, count(DISTINCT value) AS distinct_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM company_facts
GROUP BY cik, taxonomy, raw_tag, unit, accn, "start", "end", fp, frame
HAVING count(*) > 1"""

ISSUERS_WITHOUT_METADATA_SQL = """
SELECT cik, count(*) AS fact_rows FROM company_facts f
WHERE NOT EXISTS (SELECT 1 FROM submissions s WHERE TRY_CAST(trim(s.cik) AS BIGINT) = f.cik)
GROUP BY cik"""


CHECK_RELATIONSHIPS_SQL = "WITH" + _AUTHORITATIVE + "," + _DIM + """
SELECT md5(concat_ws('-', CAST(a.cik AS VARCHAR), CAST(a.fiscal_year AS VARCHAR),
                     a.fiscal_period, a.standard_concept)) AS financial_key, a.cik
FROM authoritative a WHERE a.cik IS NULL OR a.cik NOT IN (SELECT cik FROM dim
                                                          WHERE cik IS NOT NULL)"""

UNRESOLVED_TICKERS_SQL = """
WITH entries AS (
  SELECT run_id, upper(regexp_replace(e, '^\\s+|\\s+$', '', 'g')) AS ticker
  FROM universe_requests, unnest(string_split(tickers, ',')) AS t(e))
SELECT DISTINCT run_id, ticker FROM entries
WHERE ticker <> '' AND ticker NOT IN (SELECT upper(ticker) FROM ticker_map)"""

ATTACH_PRICES_SQL = "WITH" + _AUTHORITATIVE + "," + _DIM + """
SELECT a.cik, a.fiscal_year, d.ticker, a.period_end, p.close
FROM authoritative a LEFT JOIN dim d ON a.cik = d.cik
LEFT JOIN daily_prices p ON p.ticker = d.ticker AND p.price_date = a.period_end
WHERE a.fiscal_period = 'FY' AND a.standard_concept = 'net_income'"""

RESTATED_VALUES_SQL = "WITH" + _AUTHORITATIVE + """,
candidates AS (
  SELECT n.*, a.value AS final_value, a.accession_number AS final_accn
  FROM normalized n JOIN authoritative a
    ON n.cik = a.cik AND n.fiscal_year = a.fiscal_year AND n.fiscal_period = a.fiscal_period
   AND n.standard_concept = a.standard_concept AND n.unit IS NOT DISTINCT FROM a.unit
   AND n.period_start IS NOT DISTINCT FROM a.period_start
   AND n.period_end IS NOT DISTINCT FROM a.period_end),
originals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, row_number() OVER (
      PARTITION BY cik, fiscal_year, fiscal_period, standard_concept
      ORDER BY filed_date ASC NULLS LAST, accession_number ASC NULLS LAST,
               priority ASC NULLS LAST, raw_tag ASC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM candidates c) WHERE rn = 1)
SELECT cik, fiscal_year, fiscal_period, standard_concept, value AS original_value,
       accession_number AS original_accn, final_value, final_accn,
       final_value - value AS change
FROM originals WHERE value IS DISTINCT FROM final_value"""

ATTACH_COMPANY_SQL = "WITH" + _AUTHORITATIVE + "," + _DIM + """
SELECT a.cik, a.fiscal_year, a.fiscal_period, a.standard_concept, a.value, d.company_key,
       d.ticker, d.name, d.industry
FROM authoritative a LEFT JOIN dim d ON a.cik = d.cik"""

# The registered screener calls use the defaults of the jobs: revenue, all
# years, 50 rows; the mart's latest year; the issuer with most company-years.

CHECK_UNIQUE_SQL = "WITH" + _AUTHORITATIVE + "," + _DIM + """,
fct AS (
  SELECT md5(concat_ws('-', CAST(cik AS VARCHAR), CAST(fiscal_year AS VARCHAR),
                       fiscal_period, standard_concept)) AS financial_key FROM authoritative)
SELECT 'stage_submissions' AS table_name, 'cik' AS column_name, CAST(cik_n AS VARCHAR) AS value,
       count(*) AS occurrences
FROM staged_submissions WHERE cik_n IS NOT NULL GROUP BY cik_n HAVING count(*) > 1
UNION ALL
SELECT 'stage_ticker_map', 'ticker', upper(ticker), count(*) FROM ticker_map
WHERE ticker IS NOT NULL GROUP BY upper(ticker) HAVING count(*) > 1
UNION ALL
SELECT 'dim_company', 'company_key', company_key, count(*) FROM dim
WHERE company_key IS NOT NULL GROUP BY company_key HAVING count(*) > 1
UNION ALL
SELECT 'fct_financials', 'financial_key', financial_key, count(*) FROM fct
WHERE financial_key IS NOT NULL GROUP BY financial_key HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = "WITH" + _AUTHORITATIVE + """
SELECT 'fct_financials' AS table_name, 'standard_concept' AS column_name,
       standard_concept AS value, count(*) AS occurrences
FROM authoritative
WHERE standard_concept IS NOT NULL AND standard_concept NOT IN
  ('revenue', 'net_income', 'total_assets', 'total_equity', 'total_liabilities')
GROUP BY standard_concept"""

STALE_ISSUERS_SQL = """
WITH latest AS (SELECT cik, max(filed) AS latest_filed FROM company_facts GROUP BY cik),
ref AS (SELECT CAST(max(loaded_at) AS DATE) AS d FROM company_facts)
SELECT cik, latest_filed, CAST(date_diff('day', latest_filed, (SELECT d FROM ref)) AS INTEGER)
         AS age_days
FROM latest
WHERE latest_filed IS NULL OR date_diff('day', latest_filed, (SELECT d FROM ref)) > 400"""

# Universe of the most recent request, unknown tickers skipped.
_UNIVERSE = """
latest_run AS (
  SELECT run_id FROM universe_requests ORDER BY requested_at DESC, run_id DESC LIMIT 1),
kept AS (
  SELECT list_filter(list_transform(string_split(tickers, ','),
                                    lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                     lambda x: x <> '') AS l
  FROM universe_requests WHERE run_id = (SELECT run_id FROM latest_run)),
requests AS (
  SELECT unnest(l) AS requested, generate_subscripts(l, 1) - 1 AS position FROM kept),
directory AS (
  SELECT upper(ticker) AS key,
         arg_max({'cik': cik_str, 'ticker': upper(ticker), 'title': title},
                 TRY_CAST(entry_key AS BIGINT)) AS w
  FROM ticker_map GROUP BY upper(ticker)),
universe AS (
  SELECT CAST(r.position AS INTEGER) AS position, d.w.ticker AS ticker, d.w.cik AS cik,
         lpad(CAST(d.w.cik AS VARCHAR), 10, '0') AS cik_padded, d.w.title AS title
  FROM requests r JOIN directory d ON upper(r.requested) = d.key)"""

RESOLVE_UNIVERSE_SQL = "WITH" + _UNIVERSE + "\nSELECT * FROM universe"

RESTRICT_TO_UNIVERSE_SQL = "WITH" + _UNIVERSE + """
SELECT * FROM company_facts WHERE cik IN (SELECT cik FROM universe)"""

_FACT_ID = """lower(sha1(concat_ws('|', CASE WHEN cik <> 0 THEN CAST(cik AS VARCHAR) ELSE '' END,
         coalesce(taxonomy, ''), coalesce(raw_tag, ''), coalesce(unit, ''), coalesce(accn, ''),
         coalesce(CAST("start" AS VARCHAR), ''), coalesce(CAST("end" AS VARCHAR), ''),
         coalesce(fp, ''), coalesce(frame, ''))))"""

_BRONZE_COLUMNS = ['cik', 'taxonomy', 'raw_tag', 'unit', 'value', 'fy', 'fp', 'form', 'frame',
                   'accn', '"start"', '"end"', 'filed']


def _ingest_sql() -> str:
    from ledgerlake.sources.document_sql import FLATTEN_COMPANY_FACTS_SQL
    same = " AND ".join(f"c.{c} IS NOT DISTINCT FROM k.{c}" for c in _BRONZE_COLUMNS)
    cols = ", ".join(_BRONZE_COLUMNS)
    return "WITH" + _UNIVERSE + f""",
flat AS ({FLATTEN_COMPANY_FACTS_SQL}),
fetched AS (
  SELECT f.*, r.fetched_at, {_FACT_ID} AS fact_id
  FROM flat f JOIN (SELECT response_id, fetched_at FROM raw_responses) r USING (response_id)
  WHERE f.cik IN (SELECT cik FROM universe)),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fact_id ORDER BY fetched_at DESC NULLS LAST, filed DESC NULLS LAST,
                                    value DESC NULLS LAST, response_id DESC) AS rn
    FROM fetched) WHERE rn = 1),
scoped AS (SELECT * FROM company_facts WHERE cik IN (SELECT cik FROM universe)),
marks AS (SELECT cik, max(filed) AS watermark FROM scoped WHERE filed IS NOT NULL
          GROUP BY cik),
after_cursor AS (
  SELECT w.* FROM winners w LEFT JOIN marks m ON w.cik = m.cik
  WHERE m.watermark IS NULL OR w.filed IS NULL OR w.filed >= m.watermark),
current_scoped AS (
  SELECT {_FACT_ID} AS fact_id, * EXCLUDE (rn) FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY cik, taxonomy, raw_tag, unit, accn, "start", "end", fp, frame
      ORDER BY loaded_at DESC NULLS LAST, filed DESC NULLS LAST, value DESC NULLS LAST,
               fy DESC NULLS LAST, form DESC NULLS LAST) AS rn
    FROM scoped s) WHERE rn = 1)
SELECT fact_id, {cols} FROM after_cursor k
WHERE NOT EXISTS (SELECT 1 FROM current_scoped c WHERE c.fact_id = k.fact_id AND {same})"""


INGEST_BRONZE_SQL = _ingest_sql()
