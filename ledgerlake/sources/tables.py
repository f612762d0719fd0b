"""Readers for the landed tables.

Tables are Parquet datasets named ``<name>.parquet`` (a file or a folder)
under a base path, or any path given directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import CONCEPT_MAP


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_glob(base: str, name: str) -> str:
    """A path pattern matching exactly the table ``name`` below ``base``.

    File stream sources need a folder or a pattern; a pattern whose last
    character is a one-letter class matches the table whether it is a single
    Parquet file or a folder of files.
    """
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base``."""
    return spark.read.parquet(table_path(base, name))


def register_views(spark: SparkSession, base: str, names: list[str],
                   prefix: str = "") -> list[str]:
    """Expose tables to SQL as temporary views ``<prefix><name>``; returns the view names."""
    views = []
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, base, name).createOrReplaceTempView(view)
        views.append(view)
    return views


def load_concept_map(spark: SparkSession, path: str) -> DataFrame:
    """The tag-to-concept map as typed rows, unchanged and with repeats kept.

    Reads a Parquet table, or a CSV seed with a header. A map without a
    ``priority`` column gets NULL priorities (ranked after numbered rules).
    """
    if path.endswith(".csv"):
        raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    else:
        raw = spark.read.parquet(path)
    cols = []
    for field in CONCEPT_MAP.fields:
        if field.name in raw.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def register_bronze_views(spark: SparkSession, base: str, prefix: str = "bronze_") -> list[str]:
    """Expose the current contents of the bronze tables to SQL.

    ``bronze_company_facts`` is the newest landed version of every fact,
    ``bronze_submissions`` the newest row per issuer, ``bronze_ticker_map``
    the directory as landed. Views are lazy: each query reads the files as
    they are then.
    """
    from ledgerlake.operators.bronze import scan_bronze
    from ledgerlake.operators.staging import current_submissions

    views = {
        "company_facts": scan_bronze(read_table(spark, base, "company_facts")),
        "submissions": current_submissions(read_table(spark, base, "submissions")),
        "ticker_map": read_table(spark, base, "ticker_map"),
    }
    names = []
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
