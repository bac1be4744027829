"""Forward filling of daily series.

Each quote is carried forward to every calendar day up to the day before the
next quote of the same series, and no further than the last quote.  One row
per series and quote day goes in; the series is a bounded calendar (one row
per day at most), so the per-series window never holds more rows than there
are days between the first and the last quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_forward_daily(quotes: DataFrame, series: list[str], day: str, carry: list[str]) -> DataFrame:
    """Expand quotes (unique per series and day) to one row per calendar day.

    Output: ``series`` columns, ``day`` (every day from the series' first to last
    quote), the ``carry`` columns of the latest quote on or before the day, and
    ``filled`` (true where no quote fell on that day).
    """
    nxt = F.lead(day).over(Window.partitionBy(*series).orderBy(day))
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(day))
    return quotes.withColumn("_next", nxt).select(
        *series, *carry, F.col(day).alias("_quote_day"),
        F.explode(F.sequence(F.col(day), last)).alias(day),
    ).select(*series, day, *carry, (F.col(day) != F.col("_quote_day")).alias("filled"))
