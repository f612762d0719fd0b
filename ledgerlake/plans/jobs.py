"""Ready-to-run queries over a folder of landed tables.

Each function takes a session and the folder that holds the tables
(``company_facts.parquet``, ``submissions.parquet``, ...) and returns a lazy
DataFrame. Required parameters of the underlying operators get defaults
here, derived from the data inside the plan rather than by collecting:
the latest fiscal year of the mart, the most recent universe request, and the
issuer with the most company-years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.joins import bounded_broadcast
from ledgerlake.operators import bronze as br
from ledgerlake.operators import concepts as cm
from ledgerlake.operators import ingest as ig
from ledgerlake.operators import marts as mt
from ledgerlake.operators import prices as pr
from ledgerlake.operators import profiling as pf
from ledgerlake.operators import quality as qu
from ledgerlake.operators import reconcile as rc
from ledgerlake.operators import screener as sc
from ledgerlake.operators import staging as st
from ledgerlake.operators import universe as un
from ledgerlake.operators.company import dim_company
from ledgerlake.operators.resolution import authoritative_facts, restated_values
from ledgerlake.plans import build as bd
from ledgerlake.plans import fundamentals as fu
from ledgerlake.plans import ingest as ing
from ledgerlake.schemas import FACT_COLUMNS
from ledgerlake.session import scratch_path
from ledgerlake.sinks import bronze as sk
from ledgerlake.sources import documents as dc
from ledgerlake.sources.tables import load_concept_map, read_table, table_glob, table_path
from ledgerlake.streaming import filings as sf
from ledgerlake.streaming import ingest as si
from ledgerlake.streaming import marts as sm


class Tables:
    """Lazy handles on the landed tables below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        if name == "concept_map":
            return load_concept_map(self.spark, table_path(self.base, name))
        return read_table(self.spark, self.base, name)


def _mart(t: Tables) -> DataFrame:
    return fu.annual_mart(t.company_facts, t.submissions, t.concept_map)


def _in_latest_year(mart: DataFrame) -> DataFrame:
    """Mart rows of its latest fiscal year.

    Joined to a one-row aggregate of the same mart (broadcast; a global
    aggregate has exactly one row), so the mart's exchanges are shared.
    """
    latest = mart.agg(F.max("fiscal_year").alias("_latest"))
    return mart.join(F.broadcast(latest), F.col("fiscal_year") == F.col("_latest")).drop("_latest")


def _busiest_issuer(mart: DataFrame) -> DataFrame:
    """One row: the issuer with the most company-years (ties: smaller cik)."""
    counts = mart.groupBy("cik").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.orderBy(F.col("_n").desc(), F.col("cik").asc()).limit(1)
            .select(F.col("cik").alias("_target")))


# Bronze state ------------------------------------------------------------

def scan_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Current bronze facts: the newest landed version of every fact identity."""
    return br.scan_bronze(br.by_identity(Tables(spark, base).company_facts))


def fact_identity(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct fact identity with its SHA-1 ``fact_id``."""
    return br.fact_identity(Tables(spark, base).company_facts)


def bronze_duplicate_facts(spark: SparkSession, base: str) -> DataFrame:
    """Fact identities landed more than once, with how many values they took."""
    return br.bronze_duplicate_facts(Tables(spark, base).company_facts)


def issuers_without_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Issuers with facts but no submissions row, with their fact counts."""
    t = Tables(spark, base)
    return br.issuers_without_metadata(t.company_facts, t.submissions)


def detect_new_filings(spark: SparkSession, base: str, cursor_path: str | None = None
                       ) -> DataFrame:
    """Compare bronze's latest filing date with the cursor stored at ``cursor_path``.

    The new date is stored when it changed. The default path is a new folder
    below the checkpoint folder, i.e. a run that starts with no cursor.
    """
    path = cursor_path or scratch_path(spark, "filing-cursor")
    return bd.advance_filing_cursor(spark, Tables(spark, base).company_facts, path)


# Staging and dimension ---------------------------------------------------

def stage_facts(spark: SparkSession, base: str) -> DataFrame:
    """Current bronze facts with typed, renamed staging columns."""
    return st.stage_facts(br.scan_bronze(br.by_identity(Tables(spark, base).company_facts)))


def stage_submissions(spark: SparkSession, base: str) -> DataFrame:
    """One current row per issuer with its primary ticker and exchange."""
    return st.stage_submissions(Tables(spark, base).submissions)


def stage_ticker_map(spark: SparkSession, base: str) -> DataFrame:
    """The ticker directory with upper-cased tickers."""
    return st.stage_ticker_map(Tables(spark, base).ticker_map)


def dim_company_table(spark: SparkSession, base: str) -> DataFrame:
    """The company dimension: one open-ended version per issuer."""
    return dim_company(st.stage_submissions(Tables(spark, base).submissions))


# Concept mapping ---------------------------------------------------------

def load_concept_map_table(spark: SparkSession, base: str) -> DataFrame:
    """The tag-to-concept map as typed rows."""
    return Tables(spark, base).concept_map


def normalize_concepts(spark: SparkSession, base: str) -> DataFrame:
    """Current facts mapped onto standard concepts, sign applied."""
    t = Tables(spark, base)
    return cm.normalize_concepts(t.company_facts, t.concept_map)


def concept_for_tag(spark: SparkSession, base: str) -> DataFrame:
    """Every raw tag of bronze with its concept under any taxonomy, or NULL."""
    t = Tables(spark, base)
    return cm.concept_for_tag(t.company_facts, t.concept_map)


def candidate_tags(spark: SparkSession, base: str) -> DataFrame:
    """The distinct raw tags the concept map draws on."""
    return cm.candidate_tags(Tables(spark, base).concept_map)


def unmapped_revenue_tags(spark: SparkSession, base: str) -> DataFrame:
    """Revenue-like us-gaap tags of bronze not mapped to revenue."""
    t = Tables(spark, base)
    return cm.unmapped_revenue_tags(t.company_facts, t.concept_map)


def check_concept_map(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the concept map's rules (empty output: the map is fine)."""
    return cm.check_concept_map(Tables(spark, base).concept_map)


# Resolution and marts ----------------------------------------------------

def authoritative(spark: SparkSession, base: str) -> DataFrame:
    """One authoritative value per issuer, fiscal year, period and concept."""
    t = Tables(spark, base)
    return fu.authoritative_values(t.company_facts, t.concept_map)


def restated(spark: SparkSession, base: str) -> DataFrame:
    """Grains whose authoritative value differs from the first reported one."""
    t = Tables(spark, base)
    normalized = cm.normalize_concepts(t.company_facts, t.concept_map)
    return restated_values(normalized, authoritative_facts(normalized))


def attach_company(spark: SparkSession, base: str) -> DataFrame:
    """Authoritative values with current company attributes (orphans kept)."""
    t = Tables(spark, base)
    auth = fu.authoritative_values(t.company_facts, t.concept_map)
    joined = mt.attach_company(auth, fu.company_dimension(t.submissions))
    return joined.select("cik", "fiscal_year", "fiscal_period", "standard_concept", "value",
                         "company_key", "ticker", "name", "industry")


def fct_financials(spark: SparkSession, base: str) -> DataFrame:
    """The long fact table with company and financial keys."""
    t = Tables(spark, base)
    return fu.fact_table(t.company_facts, t.submissions, t.concept_map)


def pivot_annual(spark: SparkSession, base: str) -> DataFrame:
    """Annual values, one row per issuer and year, one column per concept."""
    t = Tables(spark, base)
    return mt.pivot_annual(fu.authoritative_values(t.company_facts, t.concept_map))


def revenue_growth(spark: SparkSession, base: str) -> DataFrame:
    """Revenue growth against each issuer's preceding mart row."""
    t = Tables(spark, base)
    return mt.revenue_growth(
        mt.pivot_annual(fu.authoritative_values(t.company_facts, t.concept_map)))


def fundamental_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Net margin, return on assets and equity, and debt to equity."""
    t = Tables(spark, base)
    return mt.fundamental_ratios(
        mt.pivot_annual(fu.authoritative_values(t.company_facts, t.concept_map)))


def fundamentals_annual(spark: SparkSession, base: str) -> DataFrame:
    """The wide annual fundamentals mart."""
    return _mart(Tables(spark, base))


def latest_fundamentals(spark: SparkSession, base: str) -> DataFrame:
    """Each issuer's most recent company-year of the mart."""
    return mt.latest_fundamentals(_mart(Tables(spark, base)))


def mixed_unit_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Company-years whose annual concepts come in several units."""
    t = Tables(spark, base)
    return mt.mixed_unit_ratios(fu.authoritative_values(t.company_facts, t.concept_map))


# Screener ----------------------------------------------------------------

def top_net_margin(spark: SparkSession, base: str, fiscal_year: int | None = None) -> DataFrame:
    """Top ten net margins of ``fiscal_year`` (default: the mart's latest year)."""
    mart = _mart(Tables(spark, base))
    if fiscal_year is not None:
        return sc.top_net_margin(mart, fiscal_year)
    return sc.top_net_margin(_in_latest_year(mart), None)


def screen(spark: SparkSession, base: str, metric: str = "revenue", industry: str | None = None,
           fiscal_year: int | None = None, limit: int = 50, ascending: bool = False) -> DataFrame:
    """Top company-years by a metric, optionally within an industry and a year."""
    return sc.screen(_mart(Tables(spark, base)), metric, industry, fiscal_year, limit, ascending)


def metric_timeseries(spark: SparkSession, base: str, cik: int | None = None,
                      metric: str = "revenue") -> DataFrame:
    """One issuer's metric by year (default issuer: the one with most company-years)."""
    mart = _mart(Tables(spark, base))
    if cik is not None:
        return sc.metric_timeseries(mart, cik, metric)
    rows = mart.join(F.broadcast(_busiest_issuer(mart)), F.col("cik") == F.col("_target"))
    return sc.metric_timeseries(rows, F.col("_target"), metric)


def peer_comparison(spark: SparkSession, base: str, cik: int | None = None,
                    fiscal_year: int | None = None) -> DataFrame:
    """Peers of ``cik`` (default issuer: the one with most company-years).

    Only the issuers of that industry are computed: their facts are picked before
    anything is resolved.
    """
    t = Tables(spark, base)
    if cik is None:
        annual = cm.normalize_concepts(t.company_facts.where("fp = 'FY'"), t.concept_map)
        busiest = _busiest_issuer(annual.where("fiscal_year IS NOT NULL").select("cik", "fiscal_year").distinct())
        cik = (busiest.first() or [None])[0]
    companies = fu.company_dimension(t.submissions)
    industry = companies.where(F.col("cik") == F.lit(cik)).select("industry").distinct()
    peers = companies.join(F.broadcast(industry), "industry").select("cik")
    facts = t.company_facts.join(bounded_broadcast(peers), "cik", "left_semi")
    return sc.peer_comparison(fu.annual_mart(facts, t.submissions, t.concept_map), cik, fiscal_year)


def list_companies(spark: SparkSession, base: str) -> DataFrame:
    """Current companies by ticker, with positions."""
    return sc.list_companies(dim_company(st.stage_submissions(Tables(spark, base).submissions)))


def list_industries(spark: SparkSession, base: str) -> DataFrame:
    """Industries present in the mart, ascending."""
    return sc.list_industries(_mart(Tables(spark, base)))


def list_fiscal_years(spark: SparkSession, base: str) -> DataFrame:
    """Fiscal years present in the mart, newest first."""
    return sc.list_fiscal_years(_mart(Tables(spark, base)))


# Documents ---------------------------------------------------------------

def validate_documents(spark: SparkSession, base: str) -> DataFrame:
    """A verdict and reason for every fetched status-200 document."""
    return dc.validate_documents(Tables(spark, base).raw_responses)


def read_company_facts(spark: SparkSession, base: str) -> DataFrame:
    """Valid company-facts documents as typed nested rows."""
    return dc.read_company_facts(Tables(spark, base).raw_responses)


def flatten_company_facts(spark: SparkSession, base: str) -> DataFrame:
    """One row per reported value of every valid company-facts document."""
    return dc.flatten_company_facts(Tables(spark, base).raw_responses)


def read_company_concept(spark: SparkSession, base: str, cik: int | None = None,
                         tag: str | None = None, taxonomy: str = "us-gaap") -> DataFrame:
    """Valid company-concept documents in the flattened fact shape."""
    return dc.read_company_concept(Tables(spark, base).raw_responses, cik, tag, taxonomy)


def read_frames(spark: SparkSession, base: str, tag: str | None = None, ccp: str | None = None,
                uom: str = "USD", taxonomy: str = "us-gaap") -> DataFrame:
    """Rows of valid frame documents, header beside each element."""
    return dc.read_frames(Tables(spark, base).raw_responses, tag, ccp, uom, taxonomy)


def read_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Issuer metadata of valid submissions documents."""
    return dc.read_submissions(Tables(spark, base).raw_responses)


def recent_filings(spark: SparkSession, base: str) -> DataFrame:
    """Each issuer's recent filing history, one row per filing."""
    return dc.recent_filings(Tables(spark, base).raw_responses)


def read_ticker_map(spark: SparkSession, base: str) -> DataFrame:
    """Ticker-directory documents as rows, in directory order."""
    return dc.read_ticker_map(Tables(spark, base).raw_responses)


def join_listing_lists(spark: SparkSession, base: str) -> DataFrame:
    """Ticker and exchange lists of submissions as comma-joined text."""
    return dc.join_listing_lists(dc.read_submissions(Tables(spark, base).raw_responses))


def frame_fact_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Frame values with no matching or no equal fact in bronze."""
    t = Tables(spark, base)
    return rc.frame_fact_mismatches(dc.frame_rows(t.raw_responses), t.company_facts)


# Bronze writes -----------------------------------------------------------

def conform_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Flattened facts in the bronze schema; rows lacking required fields are left out and reported in a warning."""
    conformed, rejects = sk.conform_facts(dc.flatten_company_facts(Tables(spark, base).raw_responses))
    sk.report_rejects(rejects, "company facts")
    return conformed


def append_partitioned(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Append the conformed facts to a bronze table partitioned by ``fy``; one count row.

    ``target`` defaults to a new table below the session's checkpoint folder.
    """
    target = target or scratch_path(spark, "bronze-facts")
    conformed, rejects = sk.conform_facts(dc.flatten_company_facts(Tables(spark, base).raw_responses))
    sk.report_rejects(rejects, "company facts")
    n = sk.append_partitioned(conformed, target)
    return spark.createDataFrame([(n,)], "rows_appended bigint")


def replace_ticker_map(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Replace the bronze ticker table with the directory rows and read it back."""
    target = target or scratch_path(spark, "bronze-tickers")
    tickers, rejects = sk.conform_tickers(Tables(spark, base).ticker_map)
    sk.report_rejects(rejects, "ticker directory")
    sk.replace_table(tickers, target)
    return spark.read.parquet(target)


def upsert_facts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge every valid fetched company-facts document into bronze; bronze afterwards.

    Only facts that differ from the current state are appended, to the table at
    ``target`` (default: a new one below the checkpoint folder), which counts as part
    of bronze. So a second run with the same target appends nothing.
    """
    t = Tables(spark, base)
    target = target or scratch_path(spark, "bronze-facts")
    bronze = ing.with_landed(spark, t.company_facts, target)
    valid, _rejected = dc.split_documents(t.raw_responses, "companyfacts")
    fetched = _written(spark, dc.flatten_valid_company_facts(valid, extra=("fetched_at",)), "fetched-facts")
    stamp = F.lit(ing.next_load_time(bronze)).cast("timestamp")
    changed = ig.facts_to_append(bronze, fetched).select(*FACT_COLUMNS, stamp.alias("loaded_at"))
    sk.append_partitioned(changed, target)
    return br.scan_bronze(br.by_identity(ing.with_landed(spark, t.company_facts, target))).select(*ig.BRONZE_ROW)


def upsert_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Bronze submissions after merging every valid fetched submissions document."""
    t = Tables(spark, base)
    return ig.merged_submissions(t.submissions, ig.fetched_submissions(t.raw_responses))


def incremental_facts(spark: SparkSession, base: str, scope: str = "issuer") -> DataFrame:
    """Fetched facts filed on or after the bronze watermark of their issuer (or overall)."""
    t = Tables(spark, base)
    return br.apply_filed_cursor(dc.flatten_company_facts(t.raw_responses), t.company_facts,
                                 scope)


# Universe and ingest -----------------------------------------------------

def _run(t: Tables, run_id: int | None):
    return run_id if run_id is not None else un.latest_run(t.universe_requests)


def resolve_universe(spark: SparkSession, base: str, run_id: int | None = None,
                     strict: bool = False) -> DataFrame:
    """Universe of ``run_id`` (default: the latest request); unknown tickers skipped
    unless ``strict``."""
    t = Tables(spark, base)
    return un.resolve_universe(t.universe_requests, t.ticker_map, _run(t, run_id), strict)


def unresolved_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Requested tickers the directory does not know, per run."""
    t = Tables(spark, base)
    return un.unresolved_tickers(t.universe_requests, t.ticker_map)


def restrict_to_universe(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Bronze facts of the latest (or given) run's universe issuers."""
    t = Tables(spark, base)
    universe = un.resolve_universe(t.universe_requests, t.ticker_map, _run(t, run_id), False)
    return un.restrict_to_universe(t.company_facts, universe)


def ingest_bronze(spark: SparkSession, base: str, run_id: int | None = None,
                  lake: str | None = None) -> DataFrame:
    """Run the whole ingest of ``run_id`` (default: the latest request); the facts it appended.

    Quarantine, appended facts, changed submissions, the ticker directory and the
    report of rows landed are kept below ``lake`` (default: a new folder below the
    checkpoint folder). What earlier runs landed there counts as part of bronze, so a
    second run appends no facts.
    """
    t = Tables(spark, base)
    paths = ing.BronzePaths(lake or scratch_path(spark, "lake"))
    facts = ing.with_landed(spark, t.company_facts, paths.facts)
    submissions = ing.with_landed(spark, t.submissions, paths.submissions)
    if run_id is None:
        latest = t.universe_requests.select(un.latest_run(t.universe_requests)).first()
        run_id = latest[0] if latest else 0
    loaded_at = ing.next_load_time(facts, submissions)
    ing.run_ingest(spark, t.raw_responses, t.universe_requests, t.ticker_map, facts, submissions,
                   paths, run_id, loaded_at)
    landed = ing.with_landed(spark, t.company_facts.limit(0), paths.facts)
    run = landed.where(F.col("loaded_at") == F.lit(loaded_at))
    return br.with_fact_id(run).select(*ig.BRONZE_ROW)


# Prices, quality, profiling ----------------------------------------------

def attach_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each issuer's annual net-income fact with the close on its period end."""
    t = Tables(spark, base)
    fct = fu.fact_table(t.company_facts, t.submissions, t.concept_map)
    return pr.attach_prices(fct, fu.company_dimension(t.submissions), t.daily_prices)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new scratch table and read back (cuts the lineage)."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def quality_inputs(t: Tables, materialize: bool = True) -> qu.QualityInputs:
    """Inputs of the quality rules, computed from the landed tables.

    With ``materialize`` the dimension, fact table and mart are computed once
    and written below the checkpoint folder, so the rules read them instead
    of each re-deriving the mart from bronze.
    """
    facts, subs, cmap = t.company_facts, t.submissions, t.concept_map
    dim = fu.company_dimension(subs)
    fct = mt.fct_financials(fu.authoritative_values(facts, cmap), dim)
    if materialize:
        dim, fct = _written(t.spark, dim, "dim_company"), _written(t.spark, fct, "fct_financials")
    mart = mt.fundamentals_annual(fct, dim)
    if materialize:
        mart = _written(t.spark, mart, "fundamentals_annual")
    return qu.QualityInputs(
        stage_facts=None,
        stage_submissions=st.stage_submissions(subs),
        stage_ticker_map=st.stage_ticker_map(t.ticker_map),
        dim_company=dim, fct_financials=fct, fundamentals_annual=mart, concept_map=cmap,
        facts=facts)


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of the seventeen required staging and mart columns."""
    return qu.check_not_null(quality_inputs(Tables(spark, base)))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Repeated values of the four single-column keys."""
    return qu.check_unique(quality_inputs(Tables(spark, base), materialize=False))


def check_grain(spark: SparkSession, base: str) -> DataFrame:
    """Issuer-year keys occurring more than once in the mart."""
    return qu.check_grain(_mart(Tables(spark, base)))


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Concepts and current flags outside their accepted sets."""
    q = quality_inputs(Tables(spark, base), materialize=False)
    return qu.check_accepted_values(q.fct_financials, q.dim_company)


def check_relationships(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows whose issuer is missing from the dimension."""
    q = quality_inputs(Tables(spark, base), materialize=False)
    return qu.check_relationships(q.fct_financials, q.dim_company)


def check_range(spark: SparkSession, base: str, low: float = -10.0,
                high: float = 10.0) -> DataFrame:
    """Company-years with a net margin outside [low, high]."""
    return qu.check_range(_mart(Tables(spark, base)), low, high)


def check_freshness(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Whether the mart's latest fiscal year is recent enough for ``as_of``."""
    return qu.check_freshness(_mart(Tables(spark, base)), as_of)


def quality_report(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """One pass/fail line per quality rule with severity and failure count."""
    return qu.quality_report(quality_inputs(Tables(spark, base)), as_of=as_of)


def table_stats(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the bronze tables and the mart, with its latest year."""
    t = Tables(spark, base)
    return qu.table_stats(t.company_facts, t.submissions, t.ticker_map, _mart(t))


def build_marts(spark: SparkSession, base: str, out_dir: str | None = None,
                fail_on_error: bool = False) -> DataFrame:
    """Rebuild and store the marts (default: below the checkpoint folder); the report.

    ``fail_on_error`` raises after writing when an error-severity rule fails.
    """
    t = Tables(spark, base)
    out_dir = out_dir or scratch_path(spark, "marts")
    return bd.build_marts(spark, t.company_facts, t.submissions, t.ticker_map, t.concept_map,
                          out_dir, fail_on_error=fail_on_error)


def industry_ratio_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate net-margin and ROE quantiles per industry and year."""
    return pf.industry_ratio_quantiles(_mart(Tables(spark, base)))


def tag_coverage_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate issuers, exact rows and mapping status per tag."""
    t = Tables(spark, base)
    return pf.tag_coverage_approx(t.company_facts, t.concept_map)


# Streams -----------------------------------------------------------------

def stream_ingest(spark: SparkSession, base: str, run_id: int | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Stream the response table into bronze and return the facts that changed there.

    Runs until every available response is processed (``availableNow``);
    state and appended facts live in ``out_dir`` (default: below the checkpoint
    folder), so running again with the same ``out_dir`` resumes.
    """
    t = Tables(spark, base)
    universe = un.resolve_universe(t.universe_requests, t.ticker_map, _run(t, run_id), False)
    job = si.StreamIngest(spark, t.company_facts, universe,
                          out_dir or scratch_path(spark, "stream-ingest"))
    return job.run(table_glob(base, "raw_responses"))


def stream_fundamentals_annual(spark: SparkSession, base: str,
                               out_dir: str | None = None) -> DataFrame:
    """Maintain the annual mart from the facts table read as a stream; the final mart."""
    t = Tables(spark, base)
    job = sm.StreamingMart(spark, fu.company_dimension(t.submissions), t.concept_map,
                           out_dir or scratch_path(spark, "stream-mart"))
    return job.run(table_glob(base, "company_facts"))


def stream_detect_new_filings(spark: SparkSession, base: str, cursor=None,
                              out_dir: str | None = None, rebuild: bool = True) -> DataFrame:
    """Watch the facts table as a stream; on a new latest filing date rebuild the marts.

    The marts are rebuilt below ``out_dir`` when the cursor moves (``rebuild``).
    """
    t = Tables(spark, base)
    out_dir = out_dir or scratch_path(spark, "stream-filings")

    def rebuild_marts(_latest):
        bd.build_marts(spark, t.company_facts, t.submissions, t.ticker_map, t.concept_map,
                       f"{out_dir}/marts", fail_on_error=False)

    watcher = sf.FilingWatcher(spark, out_dir, cursor, rebuild_marts if rebuild else None)
    return watcher.run(table_glob(base, "company_facts"))


# Monitoring --------------------------------------------------------------

def concept_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per fiscal year, how many mart issuers report each concept and all five."""
    return pf.concept_coverage(_mart(Tables(spark, base)))


def stale_issuers(spark: SparkSession, base: str, as_of=None, max_age_days: int = 400
                  ) -> DataFrame:
    """Issuers with no filing within ``max_age_days`` of ``as_of``.

    ``as_of`` defaults to the latest load time in bronze (a scalar subquery),
    so the answer depends on the data, not the clock.
    """
    facts = Tables(spark, base).company_facts
    ref_date = as_of if as_of is not None else facts.select(F.max("loaded_at")).scalar()
    return pf.stale_issuers(facts, ref_date, max_age_days)
