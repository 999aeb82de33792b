"""Check what rides were charged against the price that earlier rides reveal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.feeds import RIDES
from .quality import load_checked

DEFAULT_CUTOFF = dt.date(2026, 3, 23)
#: Rides from which on the median price of a length counts as known.
ENOUGH = 20


def fares(rides: DataFrame, cutoff: dt.date, enough: int = ENOUGH) -> DataFrame:
    """Rides from ``cutoff`` on with the amount such a ride usually costs.

    Prices are learned from all earlier rides: the median per started minute,
    which free and discounted rides do not move.  Lengths that fewer than
    ``enough`` earlier rides have lie on the line through the known ones, whose
    slope and base are medians too.  If no length is that common, all count as
    known.  Without earlier rides the expected amount is 0.
    """
    minute = F.floor((F.unix_micros("time_ride_end") - F.unix_micros("time_ride_start")) / 60_000_000)
    rides = rides.withColumn("minute", minute)
    start = F.lit(cutoff).cast("timestamp")
    prices = materialize(rides.where(F.col("time_ride_start") < start).groupBy("minute").agg(
        F.count("*").alias("n"), F.percentile("gross_amount", F.lit(0.5)).alias("price")))
    least = min(enough, prices.agg(F.max("n")).first()[0] or 0)
    known = prices.where(F.col("n") >= least)
    # One row per common ride length, at most some thousands.
    last = Window.orderBy("minute")
    steps = known.select("minute", "price", ((F.col("price") - F.lag("price").over(last))
                                             / (F.col("minute") - F.lag("minute").over(last))).alias("step"))
    slope = steps.agg(F.coalesce(F.percentile("step", F.lit(0.5)), F.lit(0.0)).alias("slope"))
    line = steps.join(F.broadcast(slope)).agg(
        F.coalesce(F.first("slope"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.percentile(F.col("price") - F.col("slope") * F.col("minute"), F.lit(0.5)), F.lit(0.0)).alias("base"))
    expected = F.greatest(F.lit(0.0), F.coalesce("price", F.col("base") + F.col("slope") * F.col("minute")))
    return (rides.where(F.col("time_ride_start") >= start).join(known.select("minute", "price"), "minute", "left")
            .join(F.broadcast(line)).withColumn("expected_amount", expected)
            .select("ride_id", "vehicle_id", "gross_amount", "expected_amount",
                    (F.col("gross_amount") - F.col("expected_amount")).alias("difference")))


def fare_audit(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Rides from ``cutoff`` on, with what they were charged and what was to be expected."""
    return fares(load_checked(spark, data_dir, RIDES).clean, cutoff)
