"""Jobs on how values reached the store: revisions, forecasts as they were known, and raw instants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowave import SERIES, workspace
from kilowave.plans.jobs import observations
from kilowave.sources import feeds, tables

#: Prices closer than this are the same.
SAME = 1e-6


def raw_panel_of(obs: DataFrame) -> DataFrame:
    """One row per stored ``(area, ts)`` with a column per series; no averaging, grid or fill."""
    return obs.groupBy("area", "ts").agg(*[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in SERIES])


def merge_raw_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six series of every area side by side at the instants they were delivered for."""
    return raw_panel_of(observations(spark, tables_dir))


def revisions_of(deliveries: DataFrame, parts: int | None = None) -> DataFrame:
    """Per (area, series), how often and how far the last delivered value differs from the first.

    ``deliveries`` are candidate rows of the store, one per fetch and instant.  NULL differs from any
    number and equals NULL.  Deliveries of an instant meet once, in ``parts`` partitions if given.
    """
    delivery = F.struct("fetched_at", "batch_id", "line_no", "value")
    keys = ["area", "series", "ts"]
    dealt = deliveries.repartition(*keys) if parts is None else deliveries.repartition(parts, *keys)
    instants = dealt.groupBy(*keys).agg(
        F.min(delivery).alias("first"), F.max(delivery).alias("last"), (F.min("batch_id") < F.max("batch_id")).alias("again"))
    was, now = F.col("first.value"), F.col("last.value")
    revised = F.coalesce(F.abs(now - was) > SAME, was.isNull() != now.isNull())
    delay = (F.unix_micros("last.fetched_at") - F.unix_micros("first.fetched_at")) / 3.6e9
    return instants.groupBy("area", "series").agg(
        F.count(F.lit(1)).alias("instants"),
        F.count_if("again").alias("redelivered"),
        F.count_if(revised).alias("revised"),
        F.count_if(revised & now.isNull()).alias("withdrawn"),
        F.avg(F.when(revised, F.abs(now - was))).alias("mean_abs_change"),
        F.max(F.when(revised, delay)).alias("max_delay_h"))


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the values of each series can be trusted when they first arrive."""
    workspace.ensure_utc(spark)
    lines = tables.read_table(spark, tables_dir, "feed_points")
    parts = workspace.partitions_for(spark, lines.count())
    return revisions_of(feeds.observation_rows(lines, tables.read_table(spark, tables_dir, "feed_batches"), parts), parts)


def _usual_price(known: str, hour: F.Column) -> F.Column:
    """The price at ``hour`` or, if that is missing, the latest of the 24 hours before it."""
    usable = F.filter(known, lambda k: (k["hour"] <= hour) & (k["hour"] >= hour - 24))
    return F.array_max(usable)["price"]


def backtest_of(prices: DataFrame, origin_hour: int = 12) -> DataFrame:
    """Accuracy of "the price a day ahead equals today's", per area and day, as it was known at the time.

    ``prices`` are candidate rows of the price series.  Each hour serves as input of just two
    origins, so every delivery is copied twice at most, and what was known at an origin is resolved
    like the store, from earlier deliveries only.  An origin's prices, at most 72, stay together.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600)
    next_origin = hour + F.pmod(F.lit(origin_hour) - hour, F.lit(24))
    rows = prices.withColumn("_next", next_origin)
    seen_at = lambda days: F.explode(F.array(*[F.col("_next") + 24 * d for d in days]))
    before = F.col("fetched_at") < F.timestamp_seconds(F.col("origin") * 3600)

    def hourly(delivered: DataFrame, keys: list[str]) -> DataFrame:
        latest = delivered.groupBy("area", *keys, "ts").agg(F.max(F.struct("fetched_at", "batch_id", "line_no", "value"))["value"].alias("value"))
        return latest.groupBy("area", *keys, hour.alias("hour")).agg(F.avg("value").alias("price")).where("price is not null")

    known = hourly(rows.withColumn("origin", seen_at([0, 1])).where(before), ["origin"]).withColumn("final", F.lit(False))
    final = hourly(rows, ["_next"]).withColumn("origin", seen_at([-1, 0, 1])).drop("_next").withColumn("final", F.lit(True))
    entry = F.struct("hour", "price")
    days = known.unionByName(final).groupBy("area", "origin").agg(
        F.collect_list(F.when(~F.col("final"), entry)).alias("known"), F.collect_list(F.when(F.col("final"), entry)).alias("final"))
    targets = days.select("*", F.explode(F.filter("final", lambda f: f["hour"] > F.col("origin"))).alias("target"))
    day_before = F.col("target.hour") - 24
    scored = targets.select("area", "origin", F.col("target.price").alias("actual"), _usual_price("known", day_before).alias("forecast"),
                            _usual_price("final", day_before).alias("settled")).where("forecast is not null")
    error = F.col("actual") - F.col("forecast")
    return scored.groupBy("area", F.timestamp_seconds(F.col("origin") * 3600).alias("origin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"),
        F.count_if(F.col("settled").isNull() | (F.abs(F.col("settled") - F.col("forecast")) > SAME)).alias("revised"))


def backtest_as_known(spark: SparkSession, tables_dir: str, origin_hour: int = 12) -> DataFrame:
    """Replay the daily persistence forecast over the whole history without later corrections."""
    workspace.ensure_utc(spark)
    lines = tables.read_table(spark, tables_dir, "feed_points").where(F.col("feed") == "day_ahead_price")
    return backtest_of(feeds.observation_rows(lines, tables.read_table(spark, tables_dir, "feed_batches")), origin_hour)
