"""Ready-to-run analyses over a folder of landed tables: history, valuation and repair.

Like ``jobs``, each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import changes as ch
from ledgerlake.operators import currencies as cu
from ledgerlake.operators import history as hi
from ledgerlake.operators import loads as lo
from ledgerlake.operators import mapping_evidence as me
from ledgerlake.operators import peers as pe
from ledgerlake.operators import quarters as qt
from ledgerlake.operators import resolution as rs
from ledgerlake.operators import search as se
from ledgerlake.operators import unfetched as uf
from ledgerlake.operators import valuation as va
from ledgerlake.operators.concepts import normalize_concepts
from ledgerlake.plans import first_run as fr
from ledgerlake.plans import fundamentals as fu
from ledgerlake.plans import ingest as ing
from ledgerlake.plans.jobs import Tables
from ledgerlake.session import scratch_path
from ledgerlake.sinks.bronze import append_rows, replace_table
from ledgerlake.sources import defects as df
from ledgerlake.sources import documents as dc
from ledgerlake.sources import filings as fl


def _store(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written as the table at ``path`` and read back."""
    replace_table(rows, path)
    return spark.read.parquet(path)


def valuation_history(spark: SparkSession, base: str) -> DataFrame:
    """Every issuer's market value and price ratios by day, from figures filed by then."""
    t = Tables(spark, base)
    return va.valuation_history(t.daily_prices, fu.company_dimension(t.submissions),
                                t.company_facts, t.concept_map)


def company_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The company dimension with its history, and how many facts point at each version.

    Below ``out_dir`` (default: the checkpoint folder) it stores the versions as
    ``company_history`` and the fact table, keyed to the version that was current
    when each fact was filed, as ``fct_financials``.
    """
    t = Tables(spark, base)
    out = out_dir or scratch_path(spark, "company-history")
    versions = _store(spark, hi.company_versions(t.submissions), f"{out}/company_history")
    facts = fu.fact_table(t.company_facts, t.submissions, t.concept_map)
    keyed = _store(spark, hi.with_version_key(facts, versions), f"{out}/fct_financials")
    return hi.company_history(versions, keyed)


def trailing_twelve_months(spark: SparkSession, base: str) -> DataFrame:
    """Standalone quarters of revenue and net income with trailing twelve-month totals."""
    t = Tables(spark, base)
    return qt.trailing_twelve_months(normalize_concepts(t.company_facts, t.concept_map))


def restatement_history(spark: SparkSession, base: str) -> DataFrame:
    """Every value a company figure had over successive filings, in filing order."""
    t = Tables(spark, base)
    return rs.restatement_history(normalize_concepts(t.company_facts, t.concept_map))


def peer_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Percentile ranks of net margin and return on equity among industry peers."""
    t = Tables(spark, base)
    mart = fu.annual_mart(t.company_facts, t.submissions, t.concept_map)
    return pe.peer_percentiles(_store(spark, mart, scratch_path(spark, "fundamentals_annual")))


def tag_mapping_evidence(spark: SparkSession, base: str) -> DataFrame:
    """How well each unmapped tag matches each standard concept, by reported amounts."""
    t = Tables(spark, base)
    return me.tag_mapping_evidence(t.company_facts, t.concept_map)


def document_defects(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every defect of every rejected document, with its place in the JSON.

    Below ``out_dir`` (default: the checkpoint folder) the rejected documents are
    quarantined, each once over repeated runs, and the rows unfit for each bronze
    table are counted.
    """
    responses = Tables(spark, base).raw_responses
    out = out_dir or scratch_path(spark, "rejected-documents")
    ing.quarantine_documents(spark, responses, f"{out}/quarantine")
    replace_table(ing.unfit_rows(responses), f"{out}/unfit_rows")
    return df.document_defects(responses)


def unfetched_filings(spark: SparkSession, base: str, requests: str | None = None) -> DataFrame:
    """Filings that issuers list but bronze has no facts of.

    One ingest request per filing is appended to the table at ``requests`` (default: a
    new one below the checkpoint folder) unless it is there already.
    """
    t = Tables(spark, base)
    path = requests or scratch_path(spark, "ingest-requests")
    missing = uf.unfetched_filings(dc.recent_filings(t.raw_responses, "fetched_at"), t.company_facts)
    wanted, made = uf.ingest_requests(missing), ing.landed_rows(spark, path)
    append_rows(wanted if made is None else wanted.join(made, ["request_key", "cik"], "left_anti"), path)
    return missing


def facts_in_usd(spark: SparkSession, base: str) -> DataFrame:
    """The fact table in US dollars: flows at their period's mean rate, balances at the closing rate."""
    t = Tables(spark, base)
    return cu.facts_in_usd(fu.fact_table(t.company_facts, t.submissions, t.concept_map), t.exchange_rates)


def industry_totals(spark: SparkSession, base: str) -> DataFrame:
    """Annual dollar totals of industries, industry groups and the market, with like-for-like growth."""
    return cu.industry_totals(facts_in_usd(spark, base), fu.company_dimension(Tables(spark, base).submissions))


def load_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Loads of bronze facts with unusual volume, issuer counts or missing values."""
    return lo.load_anomalies(Tables(spark, base).company_facts)


def fact_changes(spark: SparkSession, base: str) -> DataFrame:
    """Values that each load of bronze facts added to the fact table, or replaced there."""
    t = Tables(spark, base)
    return ch.fact_changes(t.company_facts, t.concept_map)


def filing_sections(spark: SparkSession, base: str) -> DataFrame:
    """The narrative sections of all filings as plain text."""
    return fl.filing_sections(Tables(spark, base).filing_documents)


def search_filings(spark: SparkSession, base: str, passages: str | None = None) -> DataFrame:
    """The ten best passages of filing narratives for each question.

    The searchable passages are stored at ``passages`` (default: below the checkpoint
    folder); ``operators.search.search_passages`` answers further questions from there.
    Their words follow from their texts and are not stored.
    """
    stored = _store(spark, se.section_passages(filing_sections(spark, base)).drop("words"),
                    passages or scratch_path(spark, "filing-passages"))
    return se.search_passages(stored, Tables(spark, base).filing_questions)


def first_run(spark: SparkSession, base: str, lake: str | None = None, run_id: int | None = None,
              fail_on_error: bool = False) -> DataFrame:
    """Build an empty installation from the fetched documents; its annual mart.

    Everything is stored below ``lake`` (default: the checkpoint folder).
    """
    t = Tables(spark, base)
    return fr.first_run(spark, t.raw_responses, t.universe_requests, t.ticker_map, t.concept_map,
                        lake or scratch_path(spark, "first-run"), run_id, fail_on_error)
