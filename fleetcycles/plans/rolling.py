"""Fleet figures over any number of days, answered from one stored summary per day.

A summary holds sums, a HyperLogLog sketch of the vehicles and a KLL sketch of
the ride durations.  All of them can be merged, so a week or a month needs no
ride again, and a day that changes is summarized anew on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import diff_seconds, exact_sum
from ..session import checkpoint_root, run_folder
from ..sources.sinks import read_partitions, replace_partitions
from .cycles import cycle_rides

DATE = "ride_date"
SUMMARY = f"rides bigint, revenue double, vehicles binary, durations binary, {DATE} date"
# Typical errors: 0.8% of the number of vehicles, 0.2% of the rank of a duration.
VEHICLE_BITS, DURATION_SIZE = 14, 1500
WINDOWS = (1, 7, 28)


def summarize_days(rides: DataFrame) -> DataFrame:
    """One mergeable summary per UTC start date of published rides."""
    return rides.groupBy(F.to_date("time_ride_started").alias(DATE)).agg(
        F.count(F.lit(1)).alias("rides"), exact_sum("gross_amount").alias("revenue"),
        F.hll_sketch_agg("vehicle_id", VEHICLE_BITS).alias("vehicles"),
        F.kll_sketch_agg_bigint(diff_seconds("time_ride_started", "time_ride_ended"), DURATION_SIZE).alias("durations"))


def store_days(spark: SparkSession, root: str, rides: DataFrame, dates: Iterable = ()) -> None:
    """Store summaries of the dates that ``rides`` has in place of earlier ones.

    ``rides`` holds all rides of each such date.  Dates in ``dates`` without rides
    lose their summary; all others keep theirs.
    """
    checkpoint_root(spark)
    replace_partitions(summarize_days(rides), root, DATE, dates)


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    return read_partitions(spark, root, SUMMARY)


def rolling_metrics(summaries: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """For every summarized date the figures over the last 1, 7 and 28 days, that date included.

    Days without rides count as empty.  Durations are whole seconds that occur in
    the window.
    """
    lengths = F.explode(F.array(*map(F.lit, windows))).alias("days")
    parts = summaries.select("*", lengths).withColumn("_end", F.explode(F.sequence(DATE, F.date_add(DATE, F.col("days") - 1))))
    ends = summaries.select(F.col(DATE).alias("_end"))
    merged = parts.join(ends, "_end", "left_semi").groupBy(F.col("_end").alias(DATE), "days").agg(
        F.sum("rides").alias("rides"), exact_sum("revenue").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("active_vehicles"),
        F.kll_merge_agg_bigint("durations", DURATION_SIZE).alias("_durations"))
    return merged.select(DATE, "days", "rides", "revenue", "active_vehicles",
                         *[F.kll_sketch_get_quantile_bigint("_durations", F.lit(q / 100.0)).alias(f"p{q}") for q in (50, 90)])


def rolling_fleet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and four-weekly fleet figures for every day, from stored summaries."""
    root = f"{run_folder(spark, 'rolling_fleet_metrics')}/days"
    store_days(spark, root, cycle_rides(spark, data_dir))
    return rolling_metrics(stored_days(spark, root))
