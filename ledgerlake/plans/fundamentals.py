"""The transform chain from bronze to the marts, as lazily built DataFrames.

    bronze facts -> (map filter) -> current state -> staging -> concept join
      -> authoritative values -> fct_financials
      -> annual pivot, growth, ratios, company attributes -> annual mart
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.operators.company import dim_company
from ledgerlake.operators.concepts import normalize_concepts
from ledgerlake.operators.marts import fct_financials, fundamentals_annual
from ledgerlake.operators.resolution import authoritative_facts
from ledgerlake.operators.staging import stage_submissions


def company_dimension(submissions: DataFrame) -> DataFrame:
    return dim_company(stage_submissions(submissions))


def authoritative_values(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    return authoritative_facts(normalize_concepts(facts, concept_map))


def fact_table(facts: DataFrame, submissions: DataFrame, concept_map: DataFrame) -> DataFrame:
    return fct_financials(authoritative_values(facts, concept_map),
                          company_dimension(submissions))


def annual_mart(facts: DataFrame, submissions: DataFrame, concept_map: DataFrame) -> DataFrame:
    return fundamentals_annual(authoritative_values(facts, concept_map),
                               company_dimension(submissions))
