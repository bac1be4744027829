"""The calendar (date) dimension, generated from a day range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kantor import schemas
from kantor.functions import date_key
from kantor.sources.tables import conform

# Default bounds of the calendar: the watermark floor to the end of the last year with data.
CALENDAR_START = "2002-01-01"
CALENDAR_END = "2024-12-31"
# Names of the quarters, first to fourth.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def build_date_dimension(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: keys, names, weekday (Monday = 1), weekend flag, quarter."""
    days = spark.range(0, 1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("Date")
    )
    weekday = (F.weekday("Date") + 1).cast("tinyint")
    quarter_name = F.element_at(F.array(*[F.lit(q) for q in QUARTER_NAMES]), F.quarter("Date"))
    dim = days.select(
        date_key("Date").alias("DateKey"), "Date",
        F.dayofmonth("Date").alias("DayNumber"), weekday.alias("WeekDayNumber"),
        F.date_format("Date", "EEEE").alias("WeekDayName"),
        F.when(weekday >= 6, F.lit("Yes")).otherwise(F.lit("No")).alias("WeekendFlag"),
        F.month("Date").alias("MonthNumber"), F.date_format("Date", "MMMM").alias("MonthName"),
        F.quarter("Date").alias("QuarterNumber"), quarter_name.alias("QuarterName"),
        F.year("Date").alias("YearNumber"),
    )
    return conform(dim, schemas.DIM_DATE)
