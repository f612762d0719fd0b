"""Results do not depend on input order or on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from helpers import spark_rows
from ledgerlake.operators import bronze as br
from ledgerlake.plans.fundamentals import annual_mart, fact_table
from ledgerlake.sources.tables import load_concept_map, read_table


@pytest.fixture(scope="module")
def inputs(spark):
    base = sf_dir("odd")
    return (read_table(spark, base, "company_facts"), read_table(spark, base, "submissions"),
            load_concept_map(spark, f"{base}/concept_map.parquet"))


@pytest.fixture(scope="module")
def baseline(inputs):
    facts, subs, cmap = inputs
    return (spark_rows(annual_mart(facts, subs, cmap)),
            spark_rows(fact_table(facts, subs, cmap)), spark_rows(br.scan_bronze(facts)))


@pytest.mark.parametrize("parts,seed", [(1, 1), (3, 2), (17, 3)])
def test_order_and_partitioning_invariance(inputs, baseline, parts, seed):
    facts, subs, cmap = inputs
    shuffled = facts.orderBy(F.rand(seed)).repartition(parts)
    subs2 = subs.orderBy(F.rand(seed + 10)).repartition(parts)
    assert spark_rows(annual_mart(shuffled, subs2, cmap)) == baseline[0]
    assert spark_rows(fact_table(shuffled, subs2, cmap)) == baseline[1]
    assert spark_rows(br.scan_bronze(shuffled)) == baseline[2]
