import pytest

from conftest import sf_dir
from helpers import assert_same, duck
from ledgerlake.plans import jobs
from ledgerlake.plans import reference_sql as ref
from ledgerlake.operators.marts import MART_COLUMNS, FCT_COLUMNS

CASES = [
    ("scan_bronze", jobs.scan_bronze, ref.SCAN_BRONZE_SQL),
    ("fact_identity", jobs.fact_identity, ref.FACT_IDENTITY_SQL),
    ("stage_facts", jobs.stage_facts, ref.STAGE_FACTS_SQL),
    ("stage_submissions", jobs.stage_submissions, ref.STAGE_SUBMISSIONS_SQL),
    ("stage_ticker_map", jobs.stage_ticker_map, ref.STAGE_TICKER_MAP_SQL),
    ("dim_company", jobs.dim_company_table, ref.DIM_COMPANY_SQL),
    ("normalize_concepts", jobs.normalize_concepts, ref.NORMALIZED_CONCEPTS_SQL),
    ("authoritative_facts", jobs.authoritative, ref.AUTHORITATIVE_FACTS_SQL),
    ("fct_financials", jobs.fct_financials, ref.FCT_FINANCIALS_SQL),
    ("list_companies", jobs.list_companies, ref.LIST_COMPANIES_SQL),
    ("mixed_unit_ratios", jobs.mixed_unit_ratios, ref.MIXED_UNIT_RATIOS_SQL),
    ("concept_for_tag", jobs.concept_for_tag, ref.CONCEPT_FOR_TAG_SQL),
    ("candidate_tags", jobs.candidate_tags, ref.CANDIDATE_TAGS_SQL),
    ("load_concept_map", jobs.load_concept_map_table, ref.LOAD_CONCEPT_MAP_SQL),
    ("unmapped_revenue_tags", jobs.unmapped_revenue_tags, ref.UNMAPPED_REVENUE_TAGS_SQL),
    ("bronze_duplicate_facts", jobs.bronze_duplicate_facts, ref.BRONZE_DUPLICATE_FACTS_SQL),
    ("issuers_without_metadata", jobs.issuers_without_metadata,
     ref.ISSUERS_WITHOUT_METADATA_SQL),
    ("restated_values", jobs.restated, ref.RESTATED_VALUES_SQL),
    ("attach_company", jobs.attach_company, ref.ATTACH_COMPANY_SQL),
    ("check_unique", jobs.check_unique, ref.CHECK_UNIQUE_SQL),
    ("check_accepted_values", jobs.check_accepted_values, ref.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", jobs.check_relationships, ref.CHECK_RELATIONSHIPS_SQL),
    ("stale_issuers", jobs.stale_issuers, ref.STALE_ISSUERS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, job, sql):
    base = sf_dir(sf)
    assert_same(job(spark, base), duck(base), sql)


def test_mart_columns(spark):
    mart = jobs.fundamentals_annual(spark, sf_dir("sf0.001"))
    assert mart.columns == MART_COLUMNS
    fct = jobs.fct_financials(spark, sf_dir("sf0.001"))
    assert fct.columns == FCT_COLUMNS

