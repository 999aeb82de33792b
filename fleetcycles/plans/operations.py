"""Reports that help to run the fleet: lost tasks, impossible rides, availability, revenue and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.grid import cell_id
from ..functions.measures import EXACT_SUM_TYPE, exact_sum
from ..operators.ordered_scan import time_bucket
from ..operators.quality import check
from ..session import materialize, use_utc
from ..sources.feeds import RIDES, ROW_UID, feed_path, read_raw, typed_columns
from .cycles import DEFAULT_BUCKET_SECONDS, ORDER, cycle_rides_from_labelled, cycles_from_labelled, labelled_timeline, stored_timeline
from .quality import LATEST, feed_rules, latest_order, load_checked, load_clean
from .reports import file_date

HOUR = 3_600_000_000
DEFAULT_CUTOFF = dt.date(2026, 3, 23)


def cycle_gaps(labelled: DataFrame) -> DataFrame:
    """Stretches of a vehicle's timeline where a pickup or a deployment task seems lost.

    A deployment followed by another one lacks its pickup; rides after a pickup,
    or before anything, lack a deployment.
    """
    is_ride = F.col("event_type") == "rides"
    point = lambda c: F.when(F.col(c).isNotNull(), F.struct(*(F.col(f"{c}.{o}") for o in ORDER), F.col(f"{c}.event_type")))
    rows = labelled.where((is_ride & (F.col("status") != "kept"))
                          | ((F.col("event_type") == "deployments") & (F.col("status") == "superseded")))
    opened = F.when(is_ride, point("prev_boundary")).otherwise(F.struct(*ORDER, "event_type"))
    gaps = (rows.select("vehicle_id", opened.alias("o"), point("next_boundary").alias("c"), is_ride.alias("ride"), "gross_amount")
            .groupBy("vehicle_id", "o").agg(F.max("c").alias("c"), F.count_if("ride").alias("rides"),
                                            exact_sum("gross_amount").alias("amount")))
    by_time = Window.partitionBy("vehicle_id").orderBy(F.col("o").asc_nulls_first())
    return gaps.select(
        "vehicle_id", F.row_number().over(by_time).alias("gap"),
        F.when(F.col("o.event_type") == "deployments", "pickup").otherwise("deployment").alias("missing_task"),
        F.col("o.event_id").alias("opened_by"), F.col("c.event_id").alias("closed_by"),
        F.col("o.event_time").alias("gap_start"), F.col("c.event_time").alias("gap_end"), "rides", "amount")


def overlaps(rides: DataFrame) -> DataFrame:
    """Rides that overlap others of their vehicle, and how many.

    A ride overlaps those that start before its end, less those that end by its
    start.  Both are running counts over the vehicle's starts and ends, taken in
    time buckets, so neither long rides nor busy vehicles cost pairs.
    """
    point = lambda time, start: F.struct(F.col(time).alias("t"), F.lit(start).alias("start"))
    events = materialize(rides.select("ride_id", "vehicle_id", F.explode(F.array(
        point("time_ride_end", 0), point("time_ride_start", 1))).alias("e")).select("ride_id", "vehicle_id", "e.*")
        .withColumn("b", time_bucket("t", DEFAULT_BUCKET_SECONDS)))
    # Ends come before starts of the same instant: rides that only touch do not overlap.
    inside = Window.partitionBy("vehicle_id", "b").orderBy("t", "start").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("vehicle_id").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    carried = (events.groupBy("vehicle_id", "b").agg(F.sum("start").alias("s"), F.sum(1 - F.col("start")).alias("e"))
               .select("vehicle_id", "b", total("s", before).alias("s"), total("e", before).alias("e")))
    counted = (events.withColumns({"starts": total("start", inside), "ends": total(1 - F.col("start"), inside)})
               .join(carried, ["vehicle_id", "b"]).groupBy("ride_id").agg(
                   F.max(F.when(F.col("start") == 0, F.col("starts") + F.col("s"))).alias("begun"),
                   F.max(F.when(F.col("start") == 1, F.col("ends") + F.col("e"))).alias("done")))
    instant = rides.where("time_ride_start = time_ride_end").groupBy("vehicle_id", "time_ride_start", "time_ride_end").agg(
        F.count("*").alias("same"))
    # The ride itself has begun; one without length is also done, like others of that instant.
    return (rides.join(counted, "ride_id").join(instant, ["vehicle_id", "time_ride_start", "time_ride_end"], "left")
            .withColumn("overlaps", F.col("begun") - F.col("done") + F.coalesce(F.col("same"), F.lit(-1)))
            .where("overlaps > 0").select("ride_id", "vehicle_id", "time_ride_start", "time_ride_end", "gross_amount", "overlaps"))


def by_hour(spans: DataFrame, start: str, end: str) -> DataFrame:
    """One row per span and UTC hour that holds some of its time, with that time in microseconds."""
    first, last = F.unix_micros(start), F.unix_micros(end)
    hours = spans.where(first < last).withColumns({"_a": first, "_b": last}).withColumn(
        "_h", F.explode(F.sequence(F.floor(F.col("_a") / HOUR), F.floor((F.col("_b") - 1) / HOUR))))
    return hours.withColumns({"hour": F.timestamp_micros(F.col("_h") * HOUR),
                              "micros": F.least("_b", (F.col("_h") + 1) * HOUR) - F.greatest("_a", F.col("_h") * HOUR)})


def availability(cycles: DataFrame, rides: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Vehicles on the street and in use per hour; open cycles run to ``as_of``."""
    street = by_hour(cycles.withColumn("_end", F.coalesce("time_cycle_ended", F.lit(as_of))), "time_cycle_started", "_end")
    used = by_hour(rides, "time_ride_started", "time_ride_ended").groupBy("hour").agg(
        F.count_distinct("vehicle_id").alias("vehicles_in_use"))
    hours = street.groupBy("hour").agg(F.count_distinct("vehicle_id").alias("vehicles_on_street"),
                                       (F.sum("micros") / HOUR).alias("street_hours"))
    return hours.join(used, "hour", "left").fillna(0, ["vehicles_in_use"])


def restatement(raw: DataFrame) -> DataFrame:
    """Each day's rides and revenue as known after every delivery of raw ride rows.

    Of each ride, the best version so far counts from one delivery to the next
    that changes it, if it passes the rules.
    """
    rows = raw.where("ride_id IS NOT NULL").select(*typed_columns(RIDES), ROW_UID, file_date().alias("file_date"))
    valid = F.size("quality_checks") == 0
    version = F.struct(*latest_order(RIDES), ROW_UID, valid.alias("valid"))
    best = (check(rows.withColumn(LATEST, F.lit(True)), feed_rules(RIDES)).groupBy("ride_id", "file_date")
            .agg(F.max(version).alias("v")))
    by_file = Window.partitionBy("ride_id").orderBy("file_date")
    spans = (best.withColumns({"v": F.max("v").over(by_file), "next": F.lead("file_date").over(by_file)}).where("v.valid")
             .select(F.to_date("v.time_ride_start").alias("ride_date"), "file_date", "next",
                     F.col("v.gross_amount").cast(EXACT_SUM_TYPE).alias("amount")))
    change = lambda date, sign: F.struct(F.col(date).alias("date"), F.lit(sign).alias("n"), (sign * F.col("amount")).alias("amount"))
    changes = (spans.select("ride_date", F.explode(F.array(change("file_date", 1), change("next", -1))).alias("c"))
               .select("ride_date", "c.*").where("date IS NOT NULL").groupBy("ride_date", "date")
               .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    # A row per pair of calendar days from here on.
    dates = raw.select(file_date().alias("d")).agg(F.collect_set("d").alias("dates"))
    known = (changes.join(F.broadcast(dates)).withColumn("delivery_date", F.explode(F.filter("dates", lambda d: d >= F.col("date"))))
             .groupBy("delivery_date", "ride_date").agg(F.sum("n").alias("rides"), F.sum("amount").cast("double").alias("revenue")))
    final = Window.partitionBy("ride_date")
    last = F.max_by(F.when(F.col("rides") > 0, F.col("revenue")), "delivery_date").over(final)
    return known.withColumn("final_share", F.try_divide("revenue", last)).where("rides > 0").select(
        "delivery_date", "ride_date", "rides", "revenue", "final_share")


def demand_forecast(rides: DataFrame, cutoff: dt.date, half_life: float = 14.0) -> DataFrame:
    """Rides expected per grid cell on each of the seven days from ``cutoff`` on.

    A cell's daily rate weighs past days less the older they are; the weekday
    pattern is that of all cells together.
    """
    daily = materialize(rides.select(cell_id("start_lat", "start_lng").alias("cell_id"), F.to_date("time_ride_start").alias("ride_date"))
                        .groupBy("cell_id", "ride_date").agg(F.count("*").alias("n")))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(cutoff), "ride_date") / half_life)
    past = daily.where(F.col("ride_date") < F.lit(cutoff)).withColumns({"w": weight, "day": F.dayofweek("ride_date")})
    days = past.groupBy("ride_date").agg(F.max("w").alias("w"), F.max("day").alias("day"), F.sum("n").alias("n"))
    overall = days.agg(F.sum("w").alias("all_w"), F.sum(F.col("w") * F.col("n")).alias("all_n"))
    weekday = (days.groupBy("day").agg((F.sum(F.col("w") * F.col("n")) / F.sum("w")).alias("mean")).join(F.broadcast(overall))
               .select("day", (F.col("mean") * F.col("all_w") / F.col("all_n")).alias("factor")))
    cells = past.groupBy("cell_id").agg(F.sum(F.col("w") * F.col("n")).alias("rate")).join(F.broadcast(overall))
    week = F.explode(F.sequence(F.lit(cutoff), F.date_add(F.lit(cutoff), 6)))
    return (cells.select("cell_id", (F.col("rate") / F.col("all_w")).alias("rate"), week.alias("ride_date"))
            .withColumn("day", F.dayofweek("ride_date")).join(weekday, "day", "left").join(daily, ["cell_id", "ride_date"], "left")
            .select("cell_id", "ride_date", (F.col("rate") * F.coalesce("factor", F.lit(1.0))).alias("predicted_rides"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("actual_rides")))


# Queries over a data folder holding the raw feed tables.

def cycle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, where a pickup or deployment task seems to be lost."""
    return cycle_gaps(labelled_timeline(load_clean(spark, data_dir)))


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that overlap another ride of the same vehicle."""
    return overlaps(materialize(load_checked(spark, data_dir, RIDES).clean))


def hourly_fleet_availability(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Vehicles on the street and in use in every hour, up to ``as_of``, by default the last event."""
    lab = stored_timeline(load_clean(spark, data_dir))
    as_of = as_of or lab.agg(F.max("event_time")).first()[0]
    return availability(cycles_from_labelled(lab), cycle_rides_from_labelled(lab), as_of)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's ride revenue changes as late and corrected files arrive."""
    use_utc(spark)
    return restatement(read_raw(spark, feed_path(data_dir, "rides")))


def cell_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Daily ride demand of each grid cell in the week from ``cutoff`` on."""
    return demand_forecast(load_checked(spark, data_dir, RIDES).clean, cutoff)
