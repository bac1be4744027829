"""Table audits standing in for primary keys, foreign keys, NOT NULL and string widths.

Each check returns one row ``(check_name, violations)`` computed by a single
aggregate, so many checks over many tables run as one Spark job when unioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _one(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond one per key."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return _one(per_key, "unique", F.sum(F.col("_n") - 1))


def check_references(child: DataFrame, parent: DataFrame, keys: list[str], name: str = "reference") -> DataFrame:
    """Child rows whose key has no parent row (a null key counts as broken)."""
    orphans = child.select(*keys).join(parent.select(*keys).distinct(), keys, "left_anti")
    return _one(orphans, name, F.count(F.lit(1)))


def check_columns(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Two rows: 'not_null' counts null cells over all columns; 'width' strings over their width."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    wide = sum((F.count_if(F.length(c) > w) for c, w in widths.items()), F.lit(0))
    both = df.agg(nulls.cast("long").alias("not_null"), wide.cast("long").alias("width"))
    return both.select(F.explode(F.array(
        F.struct(F.lit("not_null").alias("check_name"), F.col("not_null").alias("violations")),
        F.struct(F.lit("width").alias("check_name"), F.col("width").alias("violations")),
    )).alias("c")).select("c.check_name", "c.violations")


def write_counted(df: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Writes a table to a new path and reads it back, with its rows and null cells counted by the write itself."""
    counts = Observation()
    nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    df.observe(counts, F.count(F.lit(1)).alias("rows"), nulls.cast("long").alias("nulls")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), counts.get
