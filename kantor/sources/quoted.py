"""Records of delimited files whose quoted values may hold line feeds, read by many tasks.

Where a record begins depends on all quotes before it, so such a file is usually read by
one task.  Here Spark cuts it into parts as any text file.  Each part tells whether it holds
an odd number of quotes and where its last record begins, once for the case that it starts
outside a quoted value and once for the case that it starts inside.  These few rows,
combined in file order, decide which case holds for each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kantor.session import store

PART = ["file", "part"]


def read_quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, record): every record after the header of each file, without its line end.

    Lines end with a line feed, with or without a carriage return before it.  Blank lines
    between records are passed over.  Only records of several lines are shuffled to be joined.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    place = text.metadataColumn("_metadata")
    lines = text.select(
        "value", place["file_path"].alias("file"), place["file_name"].alias("file_name"), place["file_block_start"].alias("part"),
        F.monotonically_increasing_id().alias("line"), F.regexp_count("value", F.lit('"')).alias("quotes"))
    before = Window.partitionBy(*PART).orderBy("line")
    inside = F.coalesce(F.sum("quotes").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    so_far = before.rowsBetween(Window.unboundedPreceding, 0)
    lines = store(
        lines.withColumn("inside", inside)
        .withColumns({f"start_{case}": F.max(F.when(F.col("inside") == case, F.col("line"))).over(so_far) for case in (0, 1)}), "quoted-lines")
    known = lines.join(_parts(lines), PART)
    # A part that starts inside a quoted value has its records begin where it seems to be inside one.
    known = known.withColumn("start", F.coalesce(F.when(F.col("enters") == 0, F.col("start_0")).otherwise(F.col("start_1")), "carried"))
    known = known.where(~F.col("start").eqNullSafe(F.col("header")))
    single = (F.col("start") == F.col("line")) & (F.col("quotes") % 2 == 0)
    joined = known.where(~single).groupBy("file", "file_name", "start").agg(
        F.array_sort(F.collect_list(F.struct("part", "line", "value"))).alias("lines"))
    records = known.where(single).select("file_name", F.col("value").alias("record")).unionByName(
        joined.select("file_name", F.array_join("lines.value", "\n").alias("record")))
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''")


def _parts(lines: DataFrame) -> DataFrame:
    """For each part of a file: whether it starts inside a quoted value, the record that runs on into it, and the file's header."""
    blank = F.col("value").isin("", "\r")
    parts = lines.groupBy(*PART).agg(
        (F.sum("quotes") % 2).alias("odd"), F.max("start_0").alias("last_0"), F.max("start_1").alias("last_1"),
        F.min(F.when(~blank, F.col("line"))).alias("first"))
    in_order = Window.partitionBy("file").orderBy("part")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.withColumn("enters", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    parts = parts.withColumn("last", F.when(F.col("enters") == 0, F.col("last_0")).otherwise(F.col("last_1")))
    return parts.select(*PART, "enters", F.last("last", ignorenulls=True).over(earlier).alias("carried"),
                        F.first("first", ignorenulls=True).over(whole).alias("header"))
