"""Where vehicles are wanted and where they are stuck: demand hotspots, ride tables by place, silent vehicles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.grid import cell_id, cell_index
from ..functions.measures import diff_seconds
from ..operators.ordered_scan import AFTER, Fill, ordered_scan, time_bucket
from ..session import materialize
from ..sources.feeds import RIDES
from .cycles import CYCLE_BASE_SQL, DEFAULT_BUCKET_SECONDS, cycle_rides_from_labelled, cycles_from_labelled, stored_timeline
from .quality import FEEDS_SQL, load_checked, load_clean

HOURS_OF_WEEK = 168


def hotspots(rides: DataFrame) -> DataFrame:
    """Getis-Ord Gi* of ride starts per grid cell and hour of the week (0 is Monday 00:00 UTC).

    Positive scores mark places and hours with more rides around them than the
    whole city has on average, negative ones fewer.  Only cells in which some
    ride starts count.  The score is NULL where all points have equally many rides.
    """
    hour = (F.weekday("time_ride_start") * 24 + F.hour("time_ride_start")).alias("hour_of_week")
    counts = materialize(rides.select(cell_index("start_lat").alias("lat"), cell_index("start_lng").alias("lng"), hour)
                         .groupBy("lat", "lng", "hour_of_week").agg(F.count("*").alias("rides")))
    # From here on sizes depend on the city's area, not on the number of rides.
    cells = counts.select("lat", "lng").distinct()
    points = (cells.withColumn("hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(HOURS_OF_WEEK - 1))))
              .join(counts, ["lat", "lng", "hour_of_week"], "left").fillna(0, ["rides"]))
    step = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    around = (points.withColumn("lat", F.explode(F.transform(step, lambda i: F.col("lat") + i)))
              .withColumn("lng", F.explode(F.transform(step, lambda i: F.col("lng") + i)))
              .withColumn("hour_of_week", F.explode(F.transform(step, lambda i: F.pmod(F.col("hour_of_week") + i, F.lit(HOURS_OF_WEEK)))))
              .groupBy("lat", "lng", "hour_of_week").agg(F.count("*").alias("w"), F.sum("rides").alias("s")))
    # Whole numbers up to the last step, so the order of rows changes nothing.
    city = points.agg(F.count("*").alias("n"), F.sum("rides").alias("total"),
                      F.sum(F.col("rides").cast("decimal(19,0)") * F.col("rides")).alias("squares"))
    n, w = F.col("n"), F.col("w")
    mean = F.col("total") / n
    deviation = F.sqrt((n * F.col("squares") - F.col("total").cast("decimal(19,0)") * F.col("total")).cast("double")) / n
    score = (F.col("s") - mean * w) / (deviation * F.sqrt((n * w - w * w) / (n - 1)))
    return (points.join(around, ["lat", "lng", "hour_of_week"]).join(F.broadcast(city))   # one row
            .select(F.concat_ws("_", "lat", "lng").alias("cell_id"), "hour_of_week", "rides",
                    F.when(deviation > 0, score).alias("score")))


def waiting_vehicles(cycles: DataFrame, rides: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Vehicles on the street, how long each has waited for a ride, and how long is usual in its cell.

    A vehicle stays put from its deployment, or the end of a ride, to the start
    of its next ride, to its pickup, or to ``as_of``.  The usual wait of a cell is
    all time spent waiting there for each ride that began there, so stays that
    ended without a ride make it longer.
    """
    order = ["time_ride_started", "ride_id"]
    following = Fill("next", F.struct(*order), AFTER, inclusive=False)
    # A cycle may hold very many rides: the scan runs in time buckets.
    rides = ordered_scan(rides.select("deployment_id", *order, "time_ride_ended",
                                      cell_id("end_latitude", "end_longitude").alias("cell_id"),
                                      time_bucket("time_ride_started", DEFAULT_BUCKET_SECONDS).alias("_bucket")),
                         "deployment_id", "_bucket", order, [following])
    first = rides.groupBy("deployment_id").agg(F.min("time_ride_started").alias("next_ride"))
    columns = ["vehicle_id", "deployment_id", "time_cycle_ended", "cell_id", "waiting_since", "next_ride"]
    before = (cycles.join(first, "deployment_id", "left")
              .withColumns({"cell_id": F.lit(None).cast("string"), "waiting_since": F.col("time_cycle_started")}).select(columns))
    after = (rides.join(cycles, "deployment_id")
             .withColumns({"waiting_since": F.col("time_ride_ended"), "next_ride": F.col("next.time_ride_started")}).select(columns))
    until = F.coalesce("next_ride", "time_cycle_ended", F.lit(as_of).cast("timestamp"))
    stays = materialize(before.unionByName(after).withColumn("until", until).withColumn(
        "waited", F.greatest(F.lit(0), diff_seconds("waiting_since", "until"))))
    usual = stays.groupBy(F.col("cell_id").alias("cell")).agg(
        F.count("next_ride").alias("rides"), F.try_divide(F.sum("waited"), F.count("next_ride")).alias("usual_wait"))
    last = stays.where("next_ride IS NULL AND time_cycle_ended IS NULL")
    return last.join(usual, F.col("cell_id").eqNullSafe(F.col("cell"))).select(
        "vehicle_id", "deployment_id", "cell_id", "waiting_since", "waited", "rides", "usual_wait",
        F.try_divide("waited", "usual_wait").alias("missed_rides"))


# Queries over a data folder holding the raw feed tables.

def demand_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and at which hours of the week ride demand stands out from the rest of the city."""
    return hotspots(load_checked(spark, data_dir, RIDES).clean)


def silent_vehicles(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Vehicles on the street by how many rides they should have had since the last one.

    ``as_of`` is by default the time of the last event.
    """
    lab = stored_timeline(load_clean(spark, data_dir))
    as_of = as_of or lab.agg(F.max("event_time")).first()[0]
    return waiting_vehicles(cycles_from_labelled(lab), cycle_rides_from_labelled(lab), as_of)


# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.

DEMAND_HOTSPOTS_SQL = f"WITH {FEEDS_SQL}" + """,
starts AS (SELECT CAST(floor(start_lat * 100) AS INTEGER) AS lat, CAST(floor(start_lng * 100) AS INTEGER) AS lng,
                  CAST((isodow(time_ride_start) - 1) * 24 + hour(time_ride_start) AS INTEGER) AS h FROM clean_rides),
points AS (SELECT c.lat, c.lng, CAST(hours.h AS INTEGER) AS h, count(s.h) AS rides
           FROM (SELECT DISTINCT lat, lng FROM starts) c CROSS JOIN range(168) hours(h)
           LEFT JOIN starts s ON s.lat = c.lat AND s.lng = c.lng AND s.h = hours.h GROUP BY ALL),
city AS (SELECT count(*) AS n, avg(rides) AS m, stddev_pop(rides) AS d FROM points),
near AS (SELECT p.lat, p.lng, p.h, p.rides, count(*) AS w, sum(q.rides) AS s
         FROM points p JOIN points q ON q.lat BETWEEN p.lat - 1 AND p.lat + 1 AND q.lng BETWEEN p.lng - 1 AND p.lng + 1
              AND (q.h - p.h + 168) % 168 IN (0, 1, 167) GROUP BY ALL)
SELECT lat || '_' || lng AS cell_id, h AS hour_of_week, rides,
       CASE WHEN d > 0 THEN (s - m * w) / (d * sqrt((n * w - w * w) / (n - 1))) END AS score FROM near, city"""

SILENT_VEHICLES_SQL = CYCLE_BASE_SQL + """,
told AS (SELECT deployment_id, time_ride_ended AS since,
                CAST(floor(end_latitude * 100) AS INTEGER) || '_' || CAST(floor(end_longitude * 100) AS INTEGER) AS cell_id,
                lead(time_ride_started) OVER (PARTITION BY deployment_id ORDER BY time_ride_started, ride_id) AS next_ride
         FROM cycle_rides
         UNION ALL
         SELECT deployment_id, time_cycle_started, NULL,
                (SELECT min(time_ride_started) FROM cycle_rides r WHERE r.deployment_id = cycles.deployment_id) FROM cycles),
stays AS (SELECT c.vehicle_id, told.*, c.time_cycle_ended, greatest(0, epoch_us(coalesce(next_ride, c.time_cycle_ended,
                 (SELECT max(event_time) FROM events))) // 1000000 - epoch_us(since) // 1000000) AS waited
          FROM told JOIN cycles c USING (deployment_id)),
usual AS (SELECT cell_id, count(next_ride) AS rides, sum(waited) / nullif(count(next_ride), 0) AS usual_wait FROM stays GROUP BY 1)
SELECT vehicle_id, deployment_id, s.cell_id, since AS waiting_since, waited, rides, usual_wait,
       waited / nullif(usual_wait, 0) AS missed_rides
FROM stays s JOIN usual u ON s.cell_id IS NOT DISTINCT FROM u.cell_id WHERE next_ride IS NULL AND time_cycle_ended IS NULL"""
