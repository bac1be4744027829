"""Dense, repeatable surrogate keys.

``monotonically_increasing_id`` is neither dense nor repeatable, and a global
``row_number()`` pulls every row into one task.  ``number_rows`` instead
range-partitions the rows on the ordering, counts each partition (one small
row per partition), turns the counts into offsets, and numbers rows within
their partition.  Keys are consecutive in the given order, from ``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kantor.session import materialize


def number_rows(df: DataFrame, order: list[str], key: str, start=1, partitions: int | None = None,
                key_type: str = "int") -> DataFrame:
    """Add ``key`` numbering ``df`` consecutively in ``order`` (a total order) from ``start``.

    ``start`` may be an int or a one-value Column expression (e.g. a literal).  Tables of more than
    2**31 rows need ``key_type`` long.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    # The partition id must not change between the count and the numbering.
    ranged = materialize(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    within = Window.partitionBy("_part").orderBy(*order)
    start_col = start if not isinstance(start, int) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(key, (start_col + F.col("_offset") + F.row_number().over(within) - 1).cast(key_type))
        .drop("_part", "_offset")
    )
