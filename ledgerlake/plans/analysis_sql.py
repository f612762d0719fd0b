"""Reference SQL (DuckDB dialect) stating what the analyses return.

Like ``reference_sql``: complete queries over views named after the landed tables, which
tests compare with the Spark results. They take each day, filing or peer by itself, as
the definitions read, and would not run on large tables.
"""

from ledgerlake.plans.reference_sql import _AUTHORITATIVE, _DIM, _NORMALIZED

_PREFERENCE = """(unit = 'USD') DESC NULLS LAST, filed_date DESC NULLS LAST,
    accession_number DESC NULLS LAST, period_end DESC NULLS LAST, period_start ASC NULLS LAST,
    priority ASC NULLS LAST, raw_tag ASC NULLS LAST, unit ASC NULLS LAST, form ASC NULLS LAST,
    value DESC NULLS LAST"""

VALUATION_HISTORY_SQL = "WITH" + _DIM + """,
quotes AS (SELECT p.*, d.cik FROM daily_prices p JOIN dim d ON d.ticker = p.ticker),
days AS (SELECT DISTINCT cik, price_date FROM quotes),
known AS (SELECT d.price_date, f.* FROM days d JOIN company_facts f
          ON f.cik = d.cik AND f.filed <= d.price_date),
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT k.*, row_number() OVER (
      PARTITION BY price_date, cik, taxonomy, raw_tag, unit, accn, "start", "end", fp, frame
      ORDER BY loaded_at DESC NULLS LAST, filed DESC NULLS LAST, value DESC NULLS LAST,
               fy DESC NULLS LAST, form DESC NULLS LAST) AS rn
    FROM known k WHERE fp = 'FY') WHERE rn = 1),
normalized AS (
  SELECT c.price_date, c.cik, c.fy AS fiscal_year, c.form, c.unit, c.accn AS accession_number,
         c.filed AS filed_date, c."start" AS period_start, c."end" AS period_end, c.raw_tag,
         m.standard_concept, c.value * m.sign AS value, m.priority
  FROM current c JOIN concept_map m ON c.raw_tag = m.raw_tag AND c.taxonomy = m.taxonomy
  WHERE c.fy IS NOT NULL),
winners AS (
  SELECT * FROM (SELECT n.*, row_number() OVER (
      PARTITION BY price_date, cik, fiscal_year, standard_concept ORDER BY """ + _PREFERENCE + """) AS rn
    FROM normalized n) WHERE rn = 1),
latest AS (SELECT price_date, cik, max(fiscal_year) AS fiscal_year FROM winners GROUP BY ALL),
shares AS (
  SELECT price_date, cik, value FROM (SELECT k.*, row_number() OVER (
      PARTITION BY price_date, cik ORDER BY "end" DESC NULLS LAST, filed DESC NULLS LAST,
                                            accn DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM known k WHERE taxonomy = 'dei' AND unit = 'shares'
      AND raw_tag = 'EntityCommonStockSharesOutstanding') WHERE rn = 1),
figures AS (
  SELECT q.ticker, q.price_date, q.cik, q.close, l.fiscal_year, q.close * s.value AS market_cap,
         n.value AS net_income, r.value AS revenue, e.value AS total_equity
  FROM quotes q
  LEFT JOIN latest l ON l.cik = q.cik AND l.price_date = q.price_date
  LEFT JOIN shares s ON s.cik = q.cik AND s.price_date = q.price_date
  LEFT JOIN winners n ON n.cik = q.cik AND n.price_date = q.price_date AND n.unit = q.currency
    AND n.fiscal_year = l.fiscal_year AND n.standard_concept = 'net_income'
  LEFT JOIN winners r ON r.cik = q.cik AND r.price_date = q.price_date AND r.unit = q.currency
    AND r.fiscal_year = l.fiscal_year AND r.standard_concept = 'revenue'
  LEFT JOIN winners e ON e.cik = q.cik AND e.price_date = q.price_date AND e.unit = q.currency
    AND e.fiscal_year = l.fiscal_year AND e.standard_concept = 'total_equity')
SELECT ticker, price_date, cik, close, fiscal_year, market_cap,
       market_cap / NULLIF(net_income, 0) AS price_to_earnings,
       market_cap / NULLIF(revenue, 0) AS price_to_sales,
       market_cap / NULLIF(total_equity, 0) AS price_to_book
FROM figures"""

COMPANY_HISTORY_SQL = "WITH" + _AUTHORITATIVE + """,
snapshots AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(trim(cik) AS BIGINT) AS cik, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day,
           NULLIF(split_part(tickers, ',', 1), '') AS ticker, name, sic, sic_description AS industry,
           fiscal_year_end, state_of_incorporation AS state, row_number() OVER (
             PARTITION BY TRY_CAST(trim(cik) AS BIGINT), CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)
             ORDER BY loaded_at DESC NULLS LAST, name DESC NULLS LAST, tickers DESC NULLS LAST) AS rn
    FROM submissions) WHERE rn = 1),
compared AS (
  SELECT *, {'a': ticker, 'b': name, 'c': sic, 'd': industry, 'e': fiscal_year_end, 'f': state} AS now,
         lag({'a': ticker, 'b': name, 'c': sic, 'd': industry, 'e': fiscal_year_end, 'f': state})
           OVER (PARTITION BY cik ORDER BY day) AS before,
         row_number() OVER (PARTITION BY cik ORDER BY day) AS number
  FROM snapshots),
starts AS (
  SELECT *, CASE WHEN number = 1 THEN DATE '1900-01-01' ELSE day END AS valid_from
  FROM compared WHERE number = 1 OR now IS DISTINCT FROM before),
versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY cik ORDER BY valid_from) AS valid_to FROM starts)
SELECT md5(CAST(v.cik AS VARCHAR) || '-' || CAST(v.valid_from AS VARCHAR)) AS company_key, v.cik,
       ticker, name, sic, industry, fiscal_year_end, state, valid_from, valid_to,
       valid_to IS NULL AS is_current,
       (SELECT count(*) FROM authoritative a WHERE a.cik = v.cik AND CASE
          WHEN a.filed_date IS NULL THEN v.valid_to IS NULL
          ELSE v.valid_from <= a.filed_date AND (v.valid_to IS NULL OR a.filed_date < v.valid_to) END) AS facts
FROM versions v"""

TRAILING_TWELVE_MONTHS_SQL = "WITH" + _NORMALIZED + """,
lengths AS (
  SELECT *, period_end - period_start + 1 AS days FROM normalized
  WHERE standard_concept IN ('revenue', 'net_income')),
periods AS (
  SELECT * FROM (SELECT *, days <= 100 AS is_quarter, row_number() OVER (
      PARTITION BY cik, standard_concept, unit, period_end, days <= 100 ORDER BY """ + _PREFERENCE + """) AS rn
    FROM lengths WHERE days BETWEEN 80 AND 100 OR days BETWEEN 350 AND 380) WHERE rn = 1),
derived AS (
  SELECT y.cik, y.standard_concept, y.unit, y.period_end, any_value(y.value) - sum(q.value) AS value
  FROM periods y JOIN periods q ON q.cik = y.cik AND q.standard_concept = y.standard_concept
    AND q.unit = y.unit AND q.is_quarter AND q.period_start >= y.period_start AND q.period_end <= y.period_end
  WHERE NOT y.is_quarter GROUP BY y.cik, y.standard_concept, y.unit, y.period_end
  HAVING count(*) = 3),
quarters AS (
  SELECT cik, standard_concept, unit, period_end, value, FALSE AS derived FROM periods WHERE is_quarter
  UNION ALL
  SELECT *, TRUE FROM derived d WHERE NOT EXISTS (
    SELECT 1 FROM periods q WHERE q.is_quarter AND q.cik = d.cik AND q.unit = d.unit
      AND q.standard_concept = d.standard_concept AND q.period_end = d.period_end))
SELECT cik, standard_concept, unit, period_end, value, derived,
       CASE WHEN period_end - lag(period_end, 3) OVER w BETWEEN 260 AND 290
            THEN lag(value, 3) OVER w + lag(value, 2) OVER w + lag(value, 1) OVER w + value END AS ttm
FROM quarters WINDOW w AS (PARTITION BY cik, standard_concept, unit ORDER BY period_end)"""

RESTATEMENT_HISTORY_SQL = "WITH" + _AUTHORITATIVE + """,
candidates AS (
  SELECT *, row_number() OVER (
    PARTITION BY cik, fiscal_year, fiscal_period, standard_concept, accession_number
    ORDER BY """ + _PREFERENCE + """) AS place
  FROM normalized n WHERE EXISTS (
    SELECT 1 FROM authoritative a
    WHERE n.cik = a.cik AND n.fiscal_year = a.fiscal_year AND n.fiscal_period = a.fiscal_period
      AND n.standard_concept = a.standard_concept AND n.unit = a.unit
      AND n.period_start IS NOT DISTINCT FROM a.period_start
      AND n.period_end IS NOT DISTINCT FROM a.period_end))
SELECT cik, fiscal_year, fiscal_period, standard_concept,
       CAST(row_number() OVER w AS INTEGER) AS version, accession_number, filed_date, form, unit,
       value, value - lag(value) OVER w AS change
FROM candidates WHERE place = 1
WINDOW w AS (PARTITION BY cik, fiscal_year, fiscal_period, standard_concept
             ORDER BY filed_date ASC NULLS FIRST, accession_number ASC)"""

PEER_PERCENTILES_SQL = "WITH" + _AUTHORITATIVE + "," + _DIM + """,
years AS (
  SELECT cik, fiscal_year, max(CASE WHEN standard_concept = 'revenue' THEN value END) AS revenue,
         max(CASE WHEN standard_concept = 'net_income' THEN value END) AS net_income,
         max(CASE WHEN standard_concept = 'total_equity' THEN value END) AS equity
  FROM authoritative WHERE fiscal_period = 'FY' GROUP BY cik, fiscal_year),
mart AS (
  SELECT y.cik, y.fiscal_year, d.industry, net_income / NULLIF(revenue, 0) AS net_margin,
         net_income / NULLIF(equity, 0) AS roe
  FROM years y LEFT JOIN dim d ON d.cik = y.cik)
SELECT m.cik, m.fiscal_year, m.industry, any_value(m.net_margin) AS net_margin,
       CASE WHEN m.industry IS NOT NULL THEN count(p.net_margin) END AS net_margin_peers,
       CASE WHEN m.industry IS NOT NULL AND any_value(m.net_margin) IS NOT NULL THEN
         coalesce(count(*) FILTER (p.net_margin < m.net_margin) / NULLIF(count(p.net_margin) - 1, 0), 0)
       END AS net_margin_percentile,
       any_value(m.roe) AS roe, CASE WHEN m.industry IS NOT NULL THEN count(p.roe) END AS roe_peers,
       CASE WHEN m.industry IS NOT NULL AND any_value(m.roe) IS NOT NULL THEN
         coalesce(count(*) FILTER (p.roe < m.roe) / NULLIF(count(p.roe) - 1, 0), 0) END AS roe_percentile
FROM mart m LEFT JOIN mart p ON p.industry = m.industry AND p.fiscal_year = m.fiscal_year
GROUP BY m.cik, m.fiscal_year, m.industry"""

TAG_MAPPING_EVIDENCE_SQL = "WITH" + _NORMALIZED + """,
unmapped AS (
  SELECT c.* FROM current_facts c WHERE NOT EXISTS (
    SELECT 1 FROM concept_map m WHERE m.raw_tag = c.raw_tag AND m.taxonomy = c.taxonomy)),
points AS (
  SELECT u.taxonomy, u.raw_tag, n.standard_concept, u.cik, u.accn, u.unit, u."start", u."end",
         bool_or(u.value = n.value) AS agrees
  FROM unmapped u JOIN normalized n
    ON n.cik = u.cik AND n.accession_number = u.accn AND n.unit = u.unit
   AND n.period_start IS NOT DISTINCT FROM u."start" AND n.period_end IS NOT DISTINCT FROM u."end"
  WHERE u.value <> 0 AND n.value <> 0 GROUP BY ALL),
evidence AS (
  SELECT taxonomy, raw_tag, standard_concept, count(*) AS shared,
         count(*) FILTER (agrees) AS agreeing, count(DISTINCT cik) FILTER (agrees) AS issuers
  FROM points GROUP BY ALL)
SELECT e.*, (SELECT count(*) FROM (SELECT DISTINCT cik, accn FROM unmapped u
                                   WHERE u.taxonomy = e.taxonomy AND u.raw_tag = e.raw_tag) f
             WHERE NOT EXISTS (SELECT 1 FROM normalized n WHERE n.cik = f.cik
               AND n.accession_number = f.accn AND n.standard_concept = e.standard_concept)) AS gaps
FROM evidence e"""

_IN_USD = _AUTHORITATIVE + """,
daily AS (SELECT currency, rate_date, max(usd) AS usd FROM exchange_rates WHERE usd > 0 GROUP BY ALL),
in_usd AS (
  SELECT cik, fiscal_year, fiscal_period, standard_concept, unit, value, CASE
    WHEN unit = 'USD' THEN 1
    WHEN period_start IS NULL THEN (SELECT max_by(usd, rate_date) FROM daily
                                    WHERE currency = unit AND rate_date <= period_end)
    ELSE (SELECT CAST(sum(CAST(usd AS DECIMAL(38, 12))) AS DOUBLE) / count(*) FROM daily
          WHERE currency = unit AND rate_date BETWEEN period_start AND period_end)
    END AS rate
  FROM authoritative)"""

FACTS_IN_USD_SQL = "WITH" + _IN_USD + " SELECT *, value * rate AS value_usd FROM in_usd"

INDUSTRY_TOTALS_SQL = "WITH" + _IN_USD + "," + _DIM + """,
years AS (
  SELECT u.cik, fiscal_year, d.sic,
         sum(CASE WHEN standard_concept = 'revenue' THEN value * rate END) AS revenue,
         sum(CASE WHEN standard_concept = 'net_income' THEN value * rate END) AS net_income,
         sum(CASE WHEN standard_concept = 'total_assets' THEN value * rate END) AS total_assets
  FROM in_usd u LEFT JOIN dim d ON d.cik = u.cik
  WHERE fiscal_period = 'FY' AND value * rate IS NOT NULL GROUP BY ALL),
grouped AS (
  SELECT 0 AS digits, '' AS code, * FROM years
  UNION ALL SELECT 2, left(sic, 2), * FROM years WHERE sic <> ''
  UNION ALL SELECT 4, sic, * FROM years WHERE sic <> '')
SELECT g.fiscal_year, g.digits, g.code AS sic, count(*) AS issuers, sum(g.revenue) AS revenue,
       sum(g.net_income) AS net_income, sum(g.total_assets) AS total_assets,
       CASE WHEN sum(b.revenue) FILTER (g.revenue IS NOT NULL) > 0
            THEN sum(g.revenue) FILTER (b.revenue IS NOT NULL)
                 / sum(b.revenue) FILTER (g.revenue IS NOT NULL) - 1 END AS revenue_growth
FROM grouped g LEFT JOIN years b ON b.cik = g.cik AND b.fiscal_year = g.fiscal_year - 1
GROUP BY g.fiscal_year, g.digits, g.code"""

LOAD_ANOMALIES_SQL = """
WITH loads AS (
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS n, count(DISTINCT cik) AS issuers,
         count(*) - count(fy) AS fy, count(*) - count(fp) AS fp, count(*) - count(form) AS form,
         count(*) - count(frame) AS frame, count(*) - count("start") AS s, count(*) - count("end") AS e,
         count(*) - count(filed) AS filed
  FROM company_facts GROUP BY 1),
monitored AS (
  SELECT load_date, unnest(['rows', 'issuers', 'null.fy', 'null.fp', 'null.form', 'null.frame', 'null.start',
                            'null.end', 'null.filed']) AS monitor,
         unnest([CAST(n AS DOUBLE), issuers, fy / n, fp / n, form / n, frame / n, s / n, e / n, filed / n]) AS value
  FROM loads),
compared AS (
  SELECT *, count(*) OVER w AS seen, avg(value) OVER w AS mean, stddev_samp(value) OVER w AS deviation,
         min(value) OVER w < max(value) OVER w AS varied
  FROM monitored
  WINDOW w AS (PARTITION BY monitor ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT load_date, monitor, value, CASE WHEN seen >= 7 THEN mean END AS expected,
       CASE WHEN seen >= 7 AND varied THEN (value - mean) / deviation END AS score,
       coalesce(seen >= 7 AND varied AND abs((value - mean) / deviation) > 3, FALSE) AS anomalous
FROM compared"""

FACT_CHANGES_SQL = """
WITH mapped AS (
  SELECT f.*, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS landed FROM company_facts f
  WHERE (raw_tag, taxonomy) IN (SELECT (raw_tag, taxonomy) FROM concept_map)),
loads AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS before
          FROM (SELECT DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM company_facts)),
current AS (
  SELECT * FROM (SELECT l.load_date, f.*, row_number() OVER (
      PARTITION BY load_date, cik, taxonomy, raw_tag, unit, accn, "start", "end", fp, frame
      ORDER BY loaded_at DESC NULLS LAST, filed DESC NULLS LAST, value DESC NULLS LAST,
               fy DESC NULLS LAST, form DESC NULLS LAST) AS version
    FROM loads l JOIN mapped f ON f.landed <= l.load_date) WHERE version = 1),
normalized AS (
  SELECT load_date, cik, fy AS fiscal_year, fp AS fiscal_period, standard_concept, c.value * m.sign AS value,
         unit, accn AS accession_number, filed AS filed_date, "start" AS period_start, "end" AS period_end,
         c.raw_tag, priority, form
  FROM current c JOIN concept_map m ON c.raw_tag = m.raw_tag AND c.taxonomy = m.taxonomy
  WHERE fy IS NOT NULL AND fp IS NOT NULL),
states AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY load_date, cik, fiscal_year, fiscal_period, standard_concept
      ORDER BY """ + _PREFERENCE + """) AS choice FROM normalized) WHERE choice = 1)
SELECT s.load_date, s.cik, s.fiscal_year, s.fiscal_period, s.standard_concept, s.value, s.unit,
       s.accession_number, s.filed_date, o.value AS old_value, o.unit AS old_unit
FROM states s JOIN loads l ON l.load_date = s.load_date
LEFT JOIN states o ON o.load_date = l.before AND o.cik = s.cik AND o.fiscal_year = s.fiscal_year
  AND o.fiscal_period = s.fiscal_period AND o.standard_concept = s.standard_concept
WHERE o.cik IS NULL OR s.value IS DISTINCT FROM o.value OR s.unit IS DISTINCT FROM o.unit"""
