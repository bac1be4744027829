"""Exchange-rate load: service responses to the daily PLN rate fact.

Responses are parsed with a fixed schema.  Per currency and quote date the
quote of the latest response wins; each currency is then filled daily from
its first to its last quote.  Rate data is bounded by (currencies x calendar
days) and does not grow with the feed's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kantor import schemas
from kantor.functions import BASE_CURRENCY, date_key, norm_key
from kantor.operators.fill import fill_forward_daily
from kantor.sources.tables import conform, publish_unseen

REASONS = ("status", "invalid_json", "no_rates", "code_mismatch")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body and the first reason (if any) the rate load cannot use them.

    Reasons, first that applies: 'status' (not 200), 'invalid_json' (null or
    not valid JSON), 'no_rates' (no rates list), 'code_mismatch' (body code
    differs from the requested one after trimming and upper-casing).
    """
    # Spread the bodies over tasks before parsing: a response file may be one split.
    spread = responses.repartition(int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parsed = spread.select(
        "response_id", "fetched_at", "code", "status", "body",
        F.from_json("body", schemas.RATE_PAYLOAD, {"columnNameOfCorruptRecord": "_corrupt_record"}).alias("_p"),
    )
    # A body the fixed schema cannot read is parsed again, schema-free, to tell bad JSON from a missing list.
    valid_json = F.when(F.col("body").isNull(), F.lit(False)).when(
        F.col("_p._corrupt_record").isNull(), F.lit(True)).otherwise(F.try_parse_json("body").isNotNull())
    parsed = parsed.withColumn("_valid_json", valid_json).drop("body")
    reason = (
        F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("status"))
        .when(~F.col("_valid_json"), F.lit("invalid_json"))
        .when(F.col("_p.rates").isNull(), F.lit("no_rates"))
        .when(~norm_key(F.col("_p.code")).eqNullSafe(norm_key("code")), F.lit("code_mismatch"))
    )
    return parsed.withColumn("reason", reason)


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses the rate load cannot use: response_id, requested code, status, reason."""
    return parse_responses(responses).where(F.col("reason").isNotNull()).select(
        "response_id", "code", "status", "reason"
    )


def usable(parsed: DataFrame) -> DataFrame:
    """Responses that are status 200 with a valid JSON body holding a rates list."""
    return parsed.where((F.col("status") == 200) & F.col("_valid_json") & F.col("_p.rates").isNotNull())


def flatten_rate_payloads(responses: DataFrame) -> DataFrame:
    """One row per quote of every usable response; nothing is deduplicated."""
    ok = usable(parse_responses(responses))
    return ok.select(
        "response_id", "fetched_at", F.col("_p.code").alias("code"),
        F.posexplode("_p.rates").alias("position", "_q"),
    ).select(
        "response_id", F.col("position").cast("int"), "fetched_at", "code",
        F.try_to_date(F.col("_q.effectiveDate"), "yyyy-MM-dd").alias("effective_date"),
        F.col("_q.mid").alias("mid"),
    )


def priced_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a code (trimmed, upper-cased), a date and a mid; an element without a mid quotes nothing."""
    return quotes.withColumn("code", norm_key("code")).where(
        F.col("effective_date").isNotNull() & F.col("code").isNotNull() & F.col("mid").isNotNull())


def winning_quotes(quotes: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One quote per (extra keys, code, effective date): the latest response wins.

    The mid is rounded half away from zero to four places (decimal(10,4)).
    """
    keys = [*(extra_keys or []), "code", "effective_date"]
    return priced_quotes(quotes).groupBy(*keys).agg(
        F.max_by("mid", F.struct("fetched_at", "response_id", "position")).alias("mid")
    ).select(*keys, F.col("mid").cast(schemas.RATE).alias("mid"))


def daily_rates(quotes: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Gap-filled daily rates per (extra keys, code) from winning quotes."""
    won = winning_quotes(quotes, extra_keys).where(F.col("mid").isNotNull())
    return fill_forward_daily(won, [*(extra_keys or []), "code"], "effective_date", ["mid"])


def load_rates(responses: DataFrame, currencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (rate fact, rejected) where rejected holds unusable responses and unknown codes."""
    facts, unknown = rates_from_quotes(flatten_rate_payloads(responses), currencies)
    return facts, rejected_responses(responses).unionByName(unknown)


def rates_from_quotes(quotes: DataFrame, currencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rate fact, rejected unknown codes) from flattened quotes of any number of responses."""
    daily = daily_rates(quotes).where(F.col("code") != BASE_CURRENCY)
    cur = F.broadcast(currencies.select(F.col("CurrencyCode").alias("code"), "CurrencyKey"))
    keyed = daily.join(cur, "code", "left")
    facts = keyed.where(F.col("CurrencyKey").isNotNull()).select(
        date_key("effective_date").alias("ConversionDateKey"),
        F.col("CurrencyKey").alias("SourceCurrencyKey"),
        F.col("mid").alias("SourceCurrencyToPLN_ExchangeRate"),
    )
    unknown = (
        keyed.where(F.col("CurrencyKey").isNull()).groupBy("code").agg(F.count(F.lit(1)).alias("days"))
        .select(F.lit(None).cast("long").alias("response_id"), "code", F.lit(None).cast("int").alias("status"),
                F.lit("unknown_currency").alias("reason"))
    )
    return conform(facts, schemas.FACT_RATE), unknown


def rates_with_codes(rate_fact: DataFrame, currencies: DataFrame) -> DataFrame:
    """Rate fact rows labelled with their currency code."""
    cur = F.broadcast(currencies.select(F.col("CurrencyKey").alias("SourceCurrencyKey"), "CurrencyCode"))
    return rate_fact.join(cur, "SourceCurrencyKey")


def fill_rate_gaps(responses: DataFrame) -> DataFrame:
    """Per fetch run (calendar date of fetched_at), fill each code's quotes forward within that run only."""
    quotes = flatten_rate_payloads(responses).withColumn("run_date", F.to_date("fetched_at"))
    daily = daily_rates(quotes, ["run_date"])
    return daily.select(
        "run_date", F.col("code").alias("SourceCurrency"),
        date_key("effective_date").alias("ConversionDateKey"),
        F.col("mid").alias("SourceCurrencyToPLN_ExchangeRate"), "filled",
    )


def rate_gap_report(responses: DataFrame, min_gap_days: int = 3) -> DataFrame:
    """Stretches of more than ``min_gap_days`` days with no quote between two quote dates of a code."""
    dates = flatten_rate_payloads(responses).select(norm_key("code").alias("code"), "effective_date").where(
        F.col("effective_date").isNotNull() & F.col("code").isNotNull()
    ).distinct()
    nxt = F.lead("effective_date").over(Window.partitionBy("code").orderBy("effective_date"))
    gaps = dates.withColumn("_next", nxt).withColumn("days", (F.datediff("_next", "effective_date") - 1).cast("int"))
    return gaps.where(F.col("days") > min_gap_days).select(
        "code", F.date_add("effective_date", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"), "days"
    )


def rate_revision_report(responses: DataFrame) -> DataFrame:
    """Quote dates whose mid changed between responses: first and current mid and the change.

    Per code (trimmed, upper-cased) and effective date, over usable responses
    with a mid: ``responses`` counts the responses quoting it, ``first_mid`` is
    the mid of the earliest (fetched_at, response_id, position), ``last_mid``
    that of the latest, which is the one the rate load uses.  Only dates quoted
    with at least two distinct mids are listed.
    """
    quotes = priced_quotes(flatten_rate_payloads(responses))
    order = F.struct("fetched_at", "response_id", "position")
    per_date = quotes.groupBy("code", "effective_date").agg(
        F.count_distinct("response_id").alias("responses"),
        F.min_by("mid", order).alias("first_mid"), F.max_by("mid", order).alias("last_mid"),
        F.min("mid").alias("_lo"), F.max("mid").alias("_hi"),
    )
    return per_date.where(F.col("_lo") != F.col("_hi")).select(
        "code", "effective_date", "responses", "first_mid", "last_mid",
        F.when(F.col("first_mid") != 0, F.col("last_mid") / F.col("first_mid") - 1).alias("change"),
    )


def fx_monthly_average(rate_fact: DataFrame, currencies: DataFrame) -> DataFrame:
    """Per currency and month: mean daily rate (filled days included), extremes and days covered."""
    rates = rates_with_codes(rate_fact, currencies).withColumn(
        "month_key", F.expr("ConversionDateKey div 100").cast("int")
    )
    r = F.col("SourceCurrencyToPLN_ExchangeRate")
    return rates.groupBy("CurrencyCode", "month_key").agg(
        (F.sum(r).cast("double") / F.count(r)).alias("avg_rate"), F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def run_rate_load(spark: SparkSession, responses: DataFrame, currencies: DataFrame, fact_path: str,
                  staging_path: str, reject_path: str) -> DataFrame:
    """Stage the rate fact, log rejects, then publish only unseen (date, currency) rows."""
    facts, rejected = load_rates(responses, currencies)
    rejected.write.option("header", True).option("quoteAll", True).csv(reject_path)
    facts.write.parquet(staging_path)
    staged = spark.read.schema(schemas.FACT_RATE).parquet(staging_path)
    return publish_unseen(spark, staged, fact_path, ["ConversionDateKey", "SourceCurrencyKey"], schemas.FACT_RATE)
