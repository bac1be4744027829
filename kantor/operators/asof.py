"""Point-in-time lookup of the stock version valid on a fact's date.

A version covers a day when its validity contains that day at 00:00:00, both
ends included, so the day a new version starts still belongs to the old one.

Versions of one ticker normally do not overlap, but a ticker can be reused by
two symbols at once.  To keep the large (fact) side to a single join with no
aggregation afterwards, overlaps are resolved on the small (dimension) side:
each ticker's timeline is cut into disjoint day segments carrying the smallest
StockKey covering it and the number of versions covering it.  A fact then
matches at most one segment.

The segment table has at most twice as many rows as the dimension has
versions.  When that count is within ``BROADCAST_MAX_ROWS`` the segments are
broadcast and the facts are not shuffled at all.  Beyond it, the distinct days
of each ticker are merged with its segments in date order, where the last
segment begun is the one in force.  A ticker has no more such days than the
calendar, however many facts it has.  The facts then join by ticker and day, so
a ticker with a large share of all rows is spread over many tasks and no
segment is copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest segment table (rows) that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def version_days(versions: DataFrame, ticker_col: str) -> DataFrame:
    """Versions as inclusive day ranges [first_day, last_day] over which they match."""
    start = F.col("ValidFromDate")
    first_day = F.when(F.date_trunc("day", start) == start, F.to_date(start)).otherwise(F.date_add(F.to_date(start), 1))
    return versions.select(
        F.col(ticker_col).alias("_ticker"), "StockKey", "StockCurrencyKey",
        first_day.alias("_first"), F.to_date("ValidToDate").alias("_last"),
    ).where(F.col("_first") <= F.col("_last"))


def ticker_segments(versions: DataFrame, ticker_col: str) -> DataFrame:
    """Disjoint day segments per ticker with the smallest covering StockKey and the cover count.

    A ticker's versions are gathered into one array (bounded by the number of
    stock files times the symbols sharing the ticker) and cut at every version
    boundary with array functions, so the whole step is one aggregation.
    """
    days = version_days(versions, ticker_col)
    per_ticker = days.groupBy("_ticker").agg(
        F.collect_list(F.struct("_first", "_last", "StockKey", "StockCurrencyKey")).alias("_vs")
    )
    points = F.array_sort(F.array_distinct(F.flatten(
        F.transform("_vs", lambda v: F.array(v["_first"], F.date_add(v["_last"], 1))))))
    per_ticker = per_ticker.withColumn("_pts", points)

    def segment(i):
        start = F.col("_pts")[i]
        cover = F.filter("_vs", lambda v: (v["_first"] <= start) & (v["_last"] >= start))
        best = F.array_min(F.transform(cover, lambda v: F.struct(v["StockKey"], v["StockCurrencyKey"])))
        return F.struct(start.alias("_seg_start"), F.date_sub(F.col("_pts")[i + 1], 1).alias("_seg_end"),
                        best.alias("_best"), F.size(cover).alias("matched_versions"))

    segs = F.transform(F.sequence(F.lit(0), F.size("_pts") - 2), segment)
    return per_ticker.select("_ticker", F.inline(segs)).where(F.col("matched_versions") > 0).select(
        "_ticker", "_seg_start", "_seg_end", F.col("_best.StockKey").alias("StockKey"),
        F.col("_best.StockCurrencyKey").alias("StockCurrencyKey"), F.col("matched_versions").cast("int"),
    )


def merged_days(facts: DataFrame, segments: DataFrame, fact_ticker: str, fact_date: str) -> DataFrame:
    """The segment in force on each day on which a ticker has facts; days without one are left out."""
    begun = segments.select("_ticker", F.col("_seg_start").alias("_day"),
                            F.struct("_seg_end", "StockKey", "StockCurrencyKey", "matched_versions").alias("_segment"))
    days = facts.select(F.col(fact_ticker).alias("_ticker"), F.col(fact_date).alias("_day")).dropna().distinct()
    timeline = Window.partitionBy("_ticker").orderBy("_day", F.col("_segment").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = begun.unionByName(days, allowMissingColumns=True).withColumn("_last", F.last("_segment", ignorenulls=True).over(timeline))
    return merged.where(F.col("_segment").isNull() & (F.col("_day") <= F.col("_last._seg_end"))).select("_ticker", "_day", "_last.*")


def lookup_as_of(facts: DataFrame, versions: DataFrame, fact_ticker: str, fact_date: str,
                 version_ticker: str, how: str = "left",
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add StockKey, StockCurrencyKey and matched_versions of the version valid on each fact's date.

    With ``how='left'`` unmatched facts keep null keys and ``matched_versions`` 0.
    """
    segments = ticker_segments(versions, version_ticker)
    bounded = 2 * versions.count() <= broadcast_max_rows
    if bounded:
        right = F.broadcast(segments)
        cond = (
            (facts[fact_ticker] == right["_ticker"])
            & (facts[fact_date] >= right["_seg_start"])
            & (facts[fact_date] <= right["_seg_end"])
        )
        joined = facts.join(right, cond, how)
    else:
        right = merged_days(facts, segments, fact_ticker, fact_date)
        joined = facts.join(right, (facts[fact_ticker] == right["_ticker"]) & (facts[fact_date] == right["_day"]), how)
    return joined.drop("_ticker", "_day", "_seg_start", "_seg_end").withColumn(
        "matched_versions", F.coalesce(F.col("matched_versions"), F.lit(0))
    )
