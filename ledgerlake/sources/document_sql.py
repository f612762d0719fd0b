"""SQL (DuckDB dialect) stating what the document readers return.

Each constant is a complete query over a view ``raw_responses``. A document
counts as valid under the same rules as ``documents.validate_documents``:
well-formed JSON whose required fields are present with the right JSON type,
and whose present dates are real ``yyyy-MM-dd`` dates.
"""

# A present date text that is not a real yyyy-MM-dd date.
_BAD_DATE = ("(({x}) IS NOT NULL AND NOT (regexp_full_match(({x}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
             "AND try_strptime(({x}), '%Y-%m-%d') IS NOT NULL))")


def _bad_date(x: str) -> str:
    return _BAD_DATE.format(x=x)


_INTEGER = "('UBIGINT', 'BIGINT')"
_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _docs(endpoint: str) -> str:
    return f"""
docs AS (
  SELECT response_id, CAST(body AS JSON) AS j FROM raw_responses
  WHERE endpoint = '{endpoint}' AND status = 200 AND json_valid(body)
    AND json_type(CAST(body AS JSON)) = 'OBJECT')"""


def _present(v: str) -> str:
    return f"(({v}) IS NOT NULL AND json_type({v}) <> 'NULL')"


READ_TICKER_MAP_SQL = "WITH" + _docs("company_tickers") + f""",
entries AS (
  SELECT response_id, k AS entry_key, json_extract(j, '$."' || k || '"') AS v
  FROM docs, unnest(json_keys(j)) AS t(k)),
bad AS (
  SELECT DISTINCT response_id FROM entries
  WHERE coalesce(json_type(v), 'MISSING') <> 'OBJECT'
     OR coalesce(json_type(v->'cik_str'), 'MISSING') NOT IN {_INTEGER}
     OR NOT {_present("v->'ticker'")} OR NOT {_present("v->'title'")})
SELECT response_id, entry_key, TRY_CAST(entry_key AS BIGINT) AS position,
       CAST(v->>'cik_str' AS BIGINT) AS cik, v->>'ticker' AS ticker, v->>'title' AS title
FROM entries WHERE response_id NOT IN (SELECT response_id FROM bad)"""

_VALID_SUBMISSIONS = "WITH" + _docs("submissions") + f""",
valid AS (
  SELECT response_id, j FROM docs
  WHERE {_present("j->'cik'")} AND {_present("j->'name'")}
    AND coalesce(list_bool_and(list_transform(
          CAST(j->'filings'->'recent'->'filingDate' AS VARCHAR[]),
          lambda x: NOT {_bad_date('x')})), TRUE))"""

READ_SUBMISSIONS_SQL = _VALID_SUBMISSIONS + """
SELECT response_id, j->>'cik' AS cik, j->>'name' AS name,
       coalesce(CAST(j->'tickers' AS VARCHAR[]), []) AS tickers,
       coalesce(CAST(j->'exchanges' AS VARCHAR[]), []) AS exchanges,
       j->>'sic' AS sic, j->>'sicDescription' AS sic_description,
       j->>'stateOfIncorporation' AS state_of_incorporation,
       j->>'fiscalYearEnd' AS fiscal_year_end
FROM valid"""

JOIN_LISTING_LISTS_SQL = _VALID_SUBMISSIONS + """
SELECT response_id, j->>'cik' AS cik,
       NULLIF(array_to_string(coalesce(CAST(j->'tickers' AS VARCHAR[]), []), ','), '')
         AS tickers,
       NULLIF(array_to_string(coalesce(CAST(j->'exchanges' AS VARCHAR[]), []), ','), '')
         AS exchanges
FROM valid"""

RECENT_FILINGS_SQL = _VALID_SUBMISSIONS + """,
arrays AS (
  SELECT response_id, TRY_CAST(trim(j->>'cik') AS BIGINT) AS cik,
         coalesce(CAST(j->'filings'->'recent'->'accessionNumber' AS VARCHAR[]), []) AS a,
         coalesce(CAST(j->'filings'->'recent'->'form' AS VARCHAR[]), []) AS f,
         coalesce(CAST(j->'filings'->'recent'->'filingDate' AS VARCHAR[]), []) AS d,
         coalesce(CAST(j->'filings'->'recent'->'primaryDocument' AS VARCHAR[]), []) AS p,
         coalesce(CAST(j->'filings'->'recent'->'primaryDocDescription' AS VARCHAR[]), []) AS q
  FROM valid),
positions AS (
  SELECT *, unnest(range(greatest(len(a), len(f), len(d), len(p), len(q)))) AS pos
  FROM arrays)
SELECT response_id, cik, CAST(pos AS INTEGER) AS position, a[pos + 1] AS accession_number,
       f[pos + 1] AS form, CAST(d[pos + 1] AS DATE) AS filing_date,
       p[pos + 1] AS primary_document, q[pos + 1] AS primary_doc_description
FROM positions"""

READ_FRAMES_SQL = "WITH" + _docs("frames") + f""",
header AS (
  SELECT response_id, j FROM docs
  WHERE {_present("j->'taxonomy'")} AND {_present("j->'tag'")} AND {_present("j->'ccp'")}
    AND {_present("j->'uom'")} AND json_type(j->'data') = 'ARRAY'),
elements AS (
  SELECT response_id, j, unnest(CAST(j->'data' AS JSON[])) AS e FROM header),
bad AS (
  SELECT DISTINCT response_id FROM elements
  WHERE coalesce(json_type(e), 'MISSING') <> 'OBJECT' OR NOT {_present("e->'accn'")}
     OR coalesce(json_type(e->'cik'), 'MISSING') NOT IN {_INTEGER}
     OR NOT {_present("e->'entityName'")}
     OR coalesce(json_type(e->'val'), 'MISSING') NOT IN {_NUMBER}
     OR {_bad_date("e->>'start'")} OR {_bad_date("e->>'end'")})
SELECT response_id, j->>'taxonomy' AS taxonomy, j->>'tag' AS tag, j->>'ccp' AS ccp,
       j->>'uom' AS uom, j->>'label' AS label, CAST(j->>'pts' AS INTEGER) AS pts,
       e->>'accn' AS accn, CAST(e->>'cik' AS BIGINT) AS cik, e->>'entityName' AS entity_name,
       CAST(e->>'start' AS DATE) AS "start", CAST(e->>'end' AS DATE) AS "end",
       CAST(e->>'val' AS DOUBLE) AS val
FROM elements
WHERE response_id NOT IN (SELECT response_id FROM bad)
  AND (j->>'uom') = 'USD' AND (j->>'taxonomy') = 'us-gaap'"""

FLATTEN_COMPANY_FACTS_SQL = "WITH" + _docs("companyfacts") + f""",
top AS (
  SELECT response_id, j FROM docs
  WHERE coalesce(json_type(j->'cik'), 'MISSING') IN {_INTEGER} AND {_present("j->'entityName'")}
    AND json_type(j->'facts') = 'OBJECT'),
taxonomies AS (
  SELECT response_id, j, k AS taxonomy, json_extract(j->'facts', '$."' || k || '"') AS tags
  FROM top, unnest(json_keys(j->'facts')) AS t(k)),
tags AS (
  SELECT response_id, taxonomy, k AS raw_tag, json_extract(tags, '$."' || k || '"') AS t
  FROM taxonomies, unnest(json_keys(tags)) AS x(k)
  WHERE json_type(tags) = 'OBJECT'),
units AS (
  SELECT response_id, taxonomy, raw_tag, k AS unit,
         json_extract(t->'units', '$."' || k || '"') AS arr
  FROM tags, unnest(json_keys(t->'units')) AS x(k)
  WHERE json_type(t) = 'OBJECT' AND json_type(t->'units') = 'OBJECT'),
entries AS (
  SELECT response_id, taxonomy, raw_tag, unit, unnest(CAST(arr AS JSON[])) AS e
  FROM units WHERE json_type(arr) = 'ARRAY'),
bad AS (
  SELECT response_id FROM taxonomies WHERE coalesce(json_type(tags), 'MISSING') <> 'OBJECT'
  UNION SELECT response_id FROM tags
    WHERE coalesce(json_type(t), 'MISSING') <> 'OBJECT'
       OR json_type(t->'units') IS DISTINCT FROM 'OBJECT'
  UNION SELECT response_id FROM units WHERE coalesce(json_type(arr), 'MISSING') <> 'ARRAY'
  UNION SELECT response_id FROM entries
    WHERE coalesce(json_type(e), 'MISSING') <> 'OBJECT'
       OR coalesce(json_type(e->'val'), 'MISSING') NOT IN {_NUMBER}
       OR NOT {_present("e->'accn'")}
       OR (json_type(e->'fy') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
       OR {_bad_date("e->>'start'")} OR {_bad_date("e->>'end'")}
       OR {_bad_date("e->>'filed'")})
SELECT e.response_id, CAST(top.j->>'cik' AS BIGINT) AS cik, taxonomy, raw_tag, unit,
       CAST(e->>'val' AS DOUBLE) AS value, CAST(e->>'fy' AS INTEGER) AS fy, e->>'fp' AS fp,
       e->>'form' AS form, e->>'frame' AS frame, e->>'accn' AS accn,
       CAST(e->>'start' AS DATE) AS "start", CAST(e->>'end' AS DATE) AS "end",
       CAST(e->>'filed' AS DATE) AS filed
FROM entries e JOIN top USING (response_id)
WHERE e.response_id NOT IN (SELECT response_id FROM bad)"""

_FLAT_BODY = FLATTEN_COMPANY_FACTS_SQL[len("WITH"):]

CONFORM_BRONZE_SQL = "WITH" + _FLAT_BODY.replace(
    "SELECT e.response_id, CAST", "SELECT CAST", 1).replace(
    "WHERE e.response_id NOT IN", "WHERE e->>'val' IS NOT NULL AND e->>'accn' IS NOT NULL\n"
    "  AND e.response_id NOT IN", 1)

INCREMENTAL_FACTS_SQL = "WITH flat AS (" + FLATTEN_COMPANY_FACTS_SQL + """),
marks AS (SELECT cik, max(filed) AS watermark FROM company_facts WHERE filed IS NOT NULL
          GROUP BY cik)
SELECT f.* FROM flat f LEFT JOIN marks m ON f.cik = m.cik
WHERE m.watermark IS NULL OR f.filed IS NULL OR f.filed >= m.watermark"""

READ_COMPANY_CONCEPT_SQL = "WITH" + _docs("companyconcept") + f""",
top AS (
  SELECT response_id, j FROM docs
  WHERE coalesce(json_type(j->'cik'), 'MISSING') IN {_INTEGER}
    AND {_present("j->'taxonomy'")} AND {_present("j->'tag'")}
    AND {_present("j->'entityName'")} AND json_type(j->'units') = 'OBJECT'),
units AS (
  SELECT response_id, k AS unit, json_extract(j->'units', '$."' || k || '"') AS arr
  FROM top, unnest(json_keys(j->'units')) AS x(k)),
entries AS (
  SELECT response_id, unit, unnest(CAST(arr AS JSON[])) AS e
  FROM units WHERE json_type(arr) = 'ARRAY'),
bad AS (
  SELECT response_id FROM units WHERE coalesce(json_type(arr), 'MISSING') <> 'ARRAY'
  UNION SELECT response_id FROM entries
    WHERE coalesce(json_type(e), 'MISSING') <> 'OBJECT'
       OR coalesce(json_type(e->'val'), 'MISSING') NOT IN {_NUMBER}
       OR NOT {_present("e->'accn'")}
       OR (json_type(e->'fy') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
       OR {_bad_date("e->>'start'")} OR {_bad_date("e->>'end'")}
       OR {_bad_date("e->>'filed'")})
SELECT e.response_id, CAST(top.j->>'cik' AS BIGINT) AS cik, top.j->>'taxonomy' AS taxonomy,
       top.j->>'tag' AS raw_tag, unit, CAST(e->>'val' AS DOUBLE) AS value,
       CAST(e->>'fy' AS INTEGER) AS fy, e->>'fp' AS fp, e->>'form' AS form,
       e->>'frame' AS frame, e->>'accn' AS accn, CAST(e->>'start' AS DATE) AS "start",
       CAST(e->>'end' AS DATE) AS "end", CAST(e->>'filed' AS DATE) AS filed
FROM entries e JOIN top USING (response_id)
WHERE e.response_id NOT IN (SELECT response_id FROM bad)
  AND (top.j->>'taxonomy') = 'us-gaap'"""

# Bronze submissions merged with every valid fetched submissions document.
UPSERT_SUBMISSIONS_SQL = _VALID_SUBMISSIONS + """,
fetched AS (
  SELECT TRY_CAST(trim(v.j->>'cik') AS BIGINT) AS cik, v.j->>'name' AS name,
         NULLIF(array_to_string(coalesce(CAST(v.j->'tickers' AS VARCHAR[]), []), ','), '')
           AS tickers,
         NULLIF(array_to_string(coalesce(CAST(v.j->'exchanges' AS VARCHAR[]), []), ','), '')
           AS exchanges,
         v.j->>'sic' AS sic, v.j->>'sicDescription' AS sic_description,
         v.j->>'stateOfIncorporation' AS state_of_incorporation,
         v.j->>'fiscalYearEnd' AS fiscal_year_end,
         1 AS src, r.fetched_at AS t, v.response_id AS rid
  FROM valid v JOIN raw_responses r USING (response_id)),
landed AS (
  SELECT TRY_CAST(trim(cik) AS BIGINT) AS cik, name, tickers, exchanges, sic, sic_description,
         state_of_incorporation, fiscal_year_end, 0 AS src, loaded_at AS t,
         CAST(NULL AS BIGINT) AS rid
  FROM submissions),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cik ORDER BY src DESC, t DESC NULLS LAST, rid DESC NULLS LAST,
                              name DESC NULLS LAST, tickers DESC NULLS LAST) AS rn
  FROM (SELECT * FROM fetched UNION ALL SELECT * FROM landed) WHERE cik IS NOT NULL)
SELECT cik, name, tickers, exchanges, sic, sic_description, state_of_incorporation,
       fiscal_year_end
FROM ranked WHERE rn = 1"""

FRAME_FACT_MISMATCHES_SQL = "WITH frames AS (" + READ_FRAMES_SQL.replace(
    "CAST(e->>'val' AS DOUBLE) AS val\n", "CAST(e->>'val' AS DOUBLE) AS val, e AS _e\n", 1) + """),
numbered AS (SELECT *, row_number() OVER () AS frame_row FROM frames),
current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (
      PARTITION BY cik, taxonomy, raw_tag, unit, accn, "start", "end", fp, frame
      ORDER BY loaded_at DESC NULLS LAST, filed DESC NULLS LAST, value DESC NULLS LAST,
               fy DESC NULLS LAST, form DESC NULLS LAST) AS rn
    FROM company_facts f) WHERE rn = 1),
matched AS (
  SELECT n.frame_row, n.response_id, n.ccp, n.tag, n.cik, n.accn, n.val AS frame_value,
         count(c.value) AS matches, bool_or(c.value = n.val) AS equal,
         max(c.value) AS fact_value
  FROM numbered n LEFT JOIN current_facts c
    ON c.cik = n.cik AND c.accn = n.accn AND c.taxonomy = n.taxonomy AND c.raw_tag = n.tag
   AND c.unit = n.uom AND c."start" IS NOT DISTINCT FROM n."start"
   AND c."end" IS NOT DISTINCT FROM n."end"
  GROUP BY ALL)
SELECT response_id, ccp, tag, cik, accn, frame_value,
       CASE WHEN matches > 0 THEN fact_value END AS fact_value,
       CASE WHEN matches = 0 THEN 'missing' ELSE 'differs' END AS status
FROM matched WHERE matches = 0 OR NOT coalesce(equal, FALSE)"""

UNFETCHED_FILINGS_SQL = _VALID_SUBMISSIONS + """,
arrays AS (
  SELECT response_id, TRY_CAST(trim(j->>'cik') AS BIGINT) AS cik,
         coalesce(CAST(j->'filings'->'recent'->'accessionNumber' AS VARCHAR[]), []) AS a,
         coalesce(CAST(j->'filings'->'recent'->'form' AS VARCHAR[]), []) AS f,
         coalesce(CAST(j->'filings'->'recent'->'filingDate' AS VARCHAR[]), []) AS d,
         coalesce(CAST(j->'filings'->'recent'->'primaryDocument' AS VARCHAR[]), []) AS p
  FROM valid),
positions AS (SELECT *, unnest(range(len(a))) AS pos FROM arrays),
listed AS (
  SELECT p.*, a[pos + 1] AS accn, f[pos + 1] AS form, row_number() OVER (
    PARTITION BY p.cik, a[pos + 1]
    ORDER BY r.fetched_at DESC NULLS LAST, p.response_id DESC, pos) AS rn
  FROM positions p JOIN raw_responses r ON r.response_id = p.response_id
  WHERE a[pos + 1] IS NOT NULL)
SELECT cik, accn AS accession_number, form, CAST(d[pos + 1] AS DATE) AS filing_date,
       p[pos + 1] AS primary_document
FROM listed WHERE rn = 1 AND accn NOT IN (SELECT accn FROM company_facts)
  AND (form IS NULL OR form IN (SELECT form FROM company_facts WHERE form IS NOT NULL))"""
