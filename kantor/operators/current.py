"""Reduce repeated deliveries of a keyed series to one current row per key.

The price feed lands the same ticker-day several times: identical repeats
inside one download, revised rows in later downloads, and, for one ticker,
overlapping re-fetches holding a tenth of all rows.  The reduction runs in one
shuffle keyed on (ticker, day) and one sort by (ticker, day, download), which
all its aggregates share, so a task holds its rows once and can spill them.  A
larger feed is dealt to more tasks, not to larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kantor.functions import norm_key
from kantor.session import deal

BAR_VALUES = ["Open", "High", "Low", "Close", "AdjClose", "Volume"]


def normalized_bars(bars: DataFrame) -> DataFrame:
    """Price bars with the ticker trimmed and upper-cased."""
    return bars.withColumn("YahooTicker", norm_key("YahooTicker"))


def counted_bars(bars: DataFrame) -> DataFrame:
    """Normalized bars with the number of rows ``_n`` that each stands for: a mergeable partial state of the reduction.

    States of separate batches can be combined by ``current_from_tuples``.
    """
    return normalized_bars(bars).withColumn("_n", F.lit(1).cast("long"))


def bars_by_download(tuples: DataFrame) -> DataFrame:
    """Per (ticker, Date, download): its ``_rows``, its smallest ``_values`` and whether its rows ``_differ``.

    ``tuples`` are bars with the number of rows ``_n`` that each stands for.
    """
    # Adding zero turns a negative zero, which equals zero, into zero.
    values = F.struct(*[(F.col(c) + F.lit(0.0)).alias(c) if c != "Volume" else F.col(c) for c in BAR_VALUES])
    rows = tuples.select("YahooTicker", "Date", "fetched_at", "fetch_id", values.alias("_bar"), "_n")
    return deal(rows, "YahooTicker", "Date").groupBy("YahooTicker", "Date", "fetched_at", "fetch_id").agg(
        F.sum("_n").alias("_rows"), F.min("_bar").alias("_values"), F.max("_bar").alias("_last"),
    ).withColumn("_differ", ~F.col("_values").eqNullSafe(F.col("_last"))).drop("_last")


def current_from_tuples(tuples: DataFrame) -> DataFrame:
    """Current bars from (possibly repeated) tuple counts; see ``current_bars``."""
    keys = ["YahooTicker", "Date"]
    per_key = bars_by_download(tuples).groupBy(*keys).agg(
        F.max_by(
            F.struct("fetch_id", "fetched_at", "_rows", "_differ", "_values"),
            F.struct("fetched_at", "fetch_id"),
        ).alias("_win"),
        F.sum("_rows").alias("_all_rows"),
    )
    conflict = F.col("_win._differ")
    return per_key.select(
        *keys,
        F.col("_win.fetch_id").alias("fetch_id"),
        F.col("_win.fetched_at").alias("fetched_at"),
        *[F.when(~conflict, F.col(f"_win._values.{c}")).alias(c) for c in BAR_VALUES],
        F.col("_win._rows").cast("int").alias("copies"),
        (F.col("_all_rows") - F.col("_win._rows")).cast("int").alias("superseded"),
        conflict.alias("conflict"),
    )


def current_bars(bars: DataFrame) -> DataFrame:
    """One current bar per (ticker, Date).

    The winning download is the one with the latest ``fetched_at``, then the
    largest ``fetch_id``.  Its rows that agree in all six value columns count
    once (NaN equals NaN, null equals null); if they still differ the bar is a
    conflict and carries no values.  ``copies`` counts the winning download's
    rows for the key and ``superseded`` the rows of all other downloads.
    """
    return current_from_tuples(counted_bars(bars))
