"""Warehouse marts over the cycle tables: dimensions, facts and fleet metrics.

Locations are grid cells of 0.01 degree, as the feeds hold no street data.
Dates are UTC calendar days; ``date_key`` is year*10000 + month*100 + day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.grid import cell_center, cell_id, cell_index
from ..functions.measures import diff_seconds, exact_avg, exact_sum
from ..operators.ordered_scan import BEFORE, Fill, ordered_scan, time_bucket
from ..operators.topk import top_k_per_key
from .cycles import (
    CYCLE_BASE_SQL, DEFAULT_BUCKET_SECONDS, build_timeline, cycle_rides_from_labelled, cycles_from_labelled,
    labelled_timeline, stored_timeline)
from .quality import load_clean

WEEK_SECONDS = 7 * 86400
DAY_SECONDS = 86400


def date_key(ts: str):
    """year*10000 + month*100 + day of the UTC date of ``ts``."""
    d = F.to_date(F.col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def location_dimension_from(rides: DataFrame) -> DataFrame:
    """Cells holding the start or end point of any kept ride, with ride counts."""
    starts = rides.select(cell_index("start_latitude").alias("lat_index"),
                          cell_index("start_longitude").alias("lng_index"),
                          F.lit(1).alias("s"), F.lit(0).alias("e"))
    ends = rides.select(cell_index("end_latitude").alias("lat_index"),
                        cell_index("end_longitude").alias("lng_index"),
                        F.lit(0).alias("s"), F.lit(1).alias("e"))
    cells = starts.unionByName(ends).groupBy("lat_index", "lng_index").agg(
        F.sum("s").cast("long").alias("ride_starts"), F.sum("e").cast("long").alias("ride_ends"))
    return cells.select(
        F.concat_ws("_", F.col("lat_index").cast("string"), F.col("lng_index").cast("string"))
        .alias("cell_id"), "lat_index", "lng_index",
        cell_center("lat_index").alias("center_latitude"),
        cell_center("lng_index").alias("center_longitude"), "ride_starts", "ride_ends")


def date_dimension_from(cycles: DataFrame, rides: DataFrame) -> DataFrame:
    """Every UTC day from the first to the last cycle or ride start, gaps included."""
    starts = (cycles.select(F.to_date("time_cycle_started").alias("d"))
              .unionByName(rides.select(F.to_date("time_ride_started").alias("d"))))
    span = starts.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    dow = F.dayofweek("date")  # Sunday 1 .. Saturday 7
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int")
        .alias("date_key"), "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), (((dow + 5) % 7) + 1).alias("day_of_week"),
        F.weekofyear("date").alias("iso_week"), dow.isin(1, 7).alias("is_weekend"))


KEY_SPREAD = 1 << 16


def with_vehicle_key(vehicles: DataFrame) -> DataFrame:
    """Number the rows (one per vehicle): place within a hash group, then the group."""
    group = F.pmod(F.xxhash64("vehicle_id"), F.lit(KEY_SPREAD))
    place = F.row_number().over(Window.partitionBy(group).orderBy("vehicle_id")).cast("long")
    return vehicles.withColumn("vehicle_key", place * KEY_SPREAD + group)


def vehicle_dimension_from(clean: dict[str, DataFrame]) -> DataFrame:
    """The vehicle dimension of the clean feeds; see ``vehicles_from_events``."""
    return vehicles_from_events(build_timeline(clean["deployments"], clean["pickups"], clean["rides"]))


def vehicles_from_events(events: DataFrame) -> DataFrame:
    """One row per vehicle of a timeline with a surrogate key, activity span and current QR code.

    The key depends on the set of vehicles alone, not on how Spark deals them
    out, so facts and dimension built by different jobs fit together.
    """
    pickup = F.when(F.col("event_type") == "pickups", F.struct("event_time", "event_id", "qr_code"))
    dim = events.groupBy("vehicle_id").agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
                                           F.max(pickup)["qr_code"].alias("current_qr_code"))
    keyed = with_vehicle_key(dim)
    return keyed.select("vehicle_id", "vehicle_key", "first_seen", "last_seen", "current_qr_code")


def ride_facts_from(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per kept ride with dimension keys and measures."""
    return rides.join(vehicles.select("vehicle_id", "vehicle_key"), "vehicle_id").select(
        "ride_id", "vehicle_key", date_key("time_ride_started").alias("date_key"),
        cell_id("start_latitude", "start_longitude").alias("start_cell_id"),
        cell_id("end_latitude", "end_longitude").alias("end_cell_id"),
        "deployment_id", "pickup_id",
        diff_seconds("time_ride_started", "time_ride_ended").alias("ride_duration"),
        "gross_amount", "distance")


def cycles_with_pickup(labelled: DataFrame) -> DataFrame:
    """Cycles plus the id of the closing pickup (NULL if open)."""
    return cycles_from_labelled(labelled, with_pickup=True)


def cycle_facts_from(cycles: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per cycle (from ``cycles_with_pickup``) with dimension keys and measures."""
    return (cycles.join(vehicles.select("vehicle_id", "vehicle_key"), "vehicle_id")
            .select("deployment_id", "pickup_id", "vehicle_key",
                    date_key("time_cycle_started").alias("date_key"),
                    F.col("time_cycle_ended").isNull().alias("is_open"), "total_rides",
                    "total_amount", "total_distance", "cycle_duration", "deployment_duration",
                    "pickup_duration"))


def _tables(spark: SparkSession, data_dir: str, shared: bool = True):
    """Clean feeds, labelled timeline, cycles and rides.

    With ``shared`` the timeline is computed once and stored, for jobs that read
    more than one of the results, or one of them more than once.
    """
    clean = load_clean(spark, data_dir)
    lab = stored_timeline(clean) if shared else labelled_timeline(clean)
    return clean, lab, cycles_from_labelled(lab), cycle_rides_from_labelled(lab)


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-cell location dimension of kept ride starts and ends."""
    _, _, _, rides = _tables(spark, data_dir, shared=False)
    return location_dimension_from(rides)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over every day on which a cycle or ride started."""
    _, _, cyc, rides = _tables(spark, data_dir)
    return date_dimension_from(cyc, rides)


def vehicle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle dimension with surrogate key, activity span and current QR code."""
    return vehicle_dimension_from(load_clean(spark, data_dir))


def ride_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride fact table: one row per kept ride."""
    _, lab, _, rides = _tables(spark, data_dir)
    return ride_facts_from(rides, vehicles_from_events(lab))


def cycle_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle fact table: one row per cycle."""
    _, lab, _, _ = _tables(spark, data_dir)
    return cycle_facts_from(cycles_with_pickup(lab), vehicles_from_events(lab))


def daily_metrics(dates: DataFrame, rides: DataFrame, cycles: DataFrame) -> DataFrame:
    """Per date: ride counts and sums, active vehicles, cycles started and open."""
    r = (rides.withColumn("date_key", date_key("time_ride_started")).groupBy("date_key")
         .agg(F.count(F.lit(1)).alias("rides"), exact_sum("gross_amount").alias("revenue"),
              exact_sum("distance").alias("distance"),
              F.count_distinct("vehicle_id").alias("active_vehicles")))
    c = (cycles.withColumn("date_key", date_key("time_cycle_started")).groupBy("date_key")
         .agg(F.count(F.lit(1)).alias("cycles_started"),
              F.count_if(F.col("time_cycle_ended").isNull()).alias("open_cycles"),
              F.avg("cycle_duration").alias("avg_cycle_duration")))
    out = dates.select("date_key").join(r, "date_key", "left").join(c, "date_key", "left")
    return out.select(
        "date_key", F.coalesce("rides", F.lit(0)).alias("rides"), "revenue", "distance",
        F.coalesce("active_vehicles", F.lit(0)).alias("active_vehicles"),
        F.coalesce("cycles_started", F.lit(0)).alias("cycles_started"),
        F.coalesce("open_cycles", F.lit(0)).alias("open_cycles"), "avg_cycle_duration")


def daily_fleet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fleet metrics over the date dimension, idle days included."""
    _, _, cyc, rides = _tables(spark, data_dir)
    return daily_metrics(date_dimension_from(cyc, rides), rides, cyc)


def hourly_demand_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rides, vehicles and revenue per start cell and UTC hour."""
    _, _, _, rides = _tables(spark, data_dir)
    return (rides.groupBy(cell_id("start_latitude", "start_longitude").alias("start_cell_id"),
                          F.date_trunc("hour", "time_ride_started").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_distinct("vehicle_id").alias("vehicles"),
                 exact_sum("gross_amount").alias("revenue")))


def grid_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix of kept rides between grid cells."""
    _, _, _, rides = _tables(spark, data_dir)
    od = rides.groupBy(cell_id("start_latitude", "start_longitude").alias("start_cell_id"),
                       cell_id("end_latitude", "end_longitude").alias("end_cell_id")).agg(
        F.count(F.lit(1)).alias("rides"), exact_sum("gross_amount").alias("revenue"),
        exact_avg("distance").alias("avg_distance"))
    return od.withColumn("same_cell", F.col("start_cell_id") == F.col("end_cell_id"))


def utilization(rides: DataFrame) -> DataFrame:
    """Per vehicle and UTC start day: kept rides, revenue, distance and riding seconds."""
    return (rides.groupBy("vehicle_id", F.to_date("time_ride_started").alias("ride_date"))
            .agg(F.count(F.lit(1)).alias("rides"), exact_sum("gross_amount").alias("revenue"),
                 exact_sum("distance").alias("distance"),
                 F.sum(diff_seconds("time_ride_started", "time_ride_ended")).alias("ride_seconds")))


def vehicle_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day: kept rides, revenue, distance and time in use."""
    _, _, _, rides = _tables(spark, data_dir, shared=False)
    return utilization(rides)


def top_vehicles_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten highest-earning vehicles of each day.

    Revenue is summed exactly (as decimals, then read back as a double), so
    the ranking and its ties do not depend on the order rows were added in.
    """
    _, _, _, rides = _tables(spark, data_dir)
    daily = (rides.groupBy("vehicle_id", F.to_date("time_ride_started").alias("ride_date"))
             .agg(F.sum(F.col("gross_amount").cast("decimal(38,10)")).cast("double")
                  .alias("revenue"), F.count(F.lit(1)).alias("rides")))
    ranked = top_k_per_key(daily, ["ride_date"],
                           [F.col("revenue").desc(), F.col("vehicle_id").asc()], k)
    return ranked.select("ride_date", F.col("rank").cast("int").alias("rank"), "vehicle_id",
                         "revenue", "rides")


def rides_per_cycle_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles by number of rides, split into open and closed."""
    _, _, cyc, _ = _tables(spark, data_dir, shared=False)
    return (cyc.groupBy("total_rides", F.col("time_cycle_ended").isNull().alias("is_open"))
            .agg(F.count(F.lit(1)).alias("cycles"), exact_sum("total_amount").alias("revenue")))


def long_cycles(spark: SparkSession, data_dir: str, max_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Closed cycles longer than seven days, and by how many days."""
    _, _, cyc, _ = _tables(spark, data_dir, shared=False)
    return (cyc.where(F.col("cycle_duration") > max_seconds)
            .select("deployment_id", "vehicle_id", "time_cycle_started", "time_cycle_ended",
                    "cycle_duration", "total_rides",
                    ((F.col("cycle_duration") - max_seconds) / DAY_SECONDS).alias("days_over")))


def open_cycles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Cycles without a pickup and their age at ``as_of`` (default: latest event)."""
    _, lab, cyc, _ = _tables(spark, data_dir)
    if as_of is None:
        ref = lab.agg(F.max("event_time")).scalar()
    else:
        ref = F.lit(as_of).cast("timestamp")
    return (cyc.where(F.col("time_cycle_ended").isNull())
            .select("vehicle_id", "deployment_id", "time_cycle_started",
                    (F.unix_seconds(ref) - F.unix_seconds("time_cycle_started")).alias("age_seconds"),
                    "total_rides", "total_amount"))


def deployment_to_first_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each cycle's start to its first kept ride."""
    _, _, cyc, rides = _tables(spark, data_dir)
    first = rides.groupBy("deployment_id").agg(
        F.min(F.struct("time_ride_started", "ride_id")).alias("_first"))
    return (cyc.join(first, "deployment_id").select(
        "deployment_id", "vehicle_id", F.col("_first.ride_id").alias("first_ride_id"),
        diff_seconds("time_cycle_started", "_first.time_ride_started").alias("wait_seconds")))


def idle_between(cycles: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each cycle with its vehicle's previous cycle and the off-street gap."""
    order = ["time_cycle_started", "deployment_id"]
    prev = Fill("prev", F.struct(*[F.col(c) for c in order], F.col("time_cycle_ended")),
                BEFORE, inclusive=False)
    staged = cycles.withColumn("_bucket", time_bucket("time_cycle_started", bucket_seconds))
    scanned = ordered_scan(staged, "vehicle_id", "_bucket", order, [prev])
    return (scanned.where(F.col("prev").isNotNull()).select(
        "deployment_id", "vehicle_id", F.col("prev.deployment_id").alias("previous_deployment_id"),
        diff_seconds("prev.time_cycle_ended", "time_cycle_started").alias("off_street_seconds")))


def idle_time_between_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each vehicle spends off the street between consecutive cycles."""
    _, _, cyc, _ = _tables(spark, data_dir, shared=False)
    return idle_between(cyc)


def cycle_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riding share of street time and revenue per street hour of closed cycles."""
    _, _, cyc, rides = _tables(spark, data_dir)
    riding = rides.groupBy("deployment_id").agg(
        F.sum(diff_seconds("time_ride_started", "time_ride_ended")).alias("_ride_seconds"))
    closed = cyc.where(F.col("cycle_duration") > 0)
    out = closed.join(riding, "deployment_id", "left").withColumn(
        "ride_seconds", F.coalesce("_ride_seconds", F.lit(0)).cast("long"))
    return out.select(
        "deployment_id", "vehicle_id", "cycle_duration", "ride_seconds",
        (F.col("ride_seconds") / F.col("cycle_duration")).alias("riding_share"),
        (F.coalesce("total_amount", F.lit(0.0)) * 3600 / F.col("cycle_duration"))
        .alias("revenue_per_hour"))


# Approximate statistics: sketches that merge across partitions, so a day or
# week with very many rows never needs its values gathered in one place.

def approx_ride_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of kept ride durations."""
    _, _, _, rides = _tables(spark, data_dir)
    dur = diff_seconds("time_ride_started", "time_ride_ended")
    q = F.percentile_approx(dur, [0.5, 0.9, 0.99], 10000)
    return (rides.groupBy(F.to_date("time_ride_started").alias("ride_date"))
            .agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
            .select("ride_date", "rides", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_daily_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles with a kept ride per day (HyperLogLog++)."""
    _, _, _, rides = _tables(spark, data_dir)
    return (rides.groupBy(F.to_date("time_ride_started").alias("ride_date"))
            .agg(F.approx_count_distinct("vehicle_id", 0.01).alias("active_vehicles"),
                 F.count(F.lit(1)).alias("rides")))


def approx_cycle_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue quartiles of closed cycles with rides, by ISO week of start."""
    _, _, cyc, _ = _tables(spark, data_dir, shared=False)
    closed = cyc.where(F.col("time_cycle_ended").isNotNull() & (F.col("total_rides") > 0))
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], 10000)
    return (closed.groupBy(F.to_date(F.date_trunc("week", "time_cycle_started")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("cycles"), q.alias("_q"))
            .select("week_start", "cycles", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.
# Jobs whose output includes the open-valued vehicle_key, or approximate
# statistics, have none.



_SECS = "epoch_us({}) // 1000000"

LOCATION_DIMENSION_SQL = CYCLE_BASE_SQL + """
SELECT lat_index || '_' || lng_index AS cell_id, lat_index, lng_index,
       (lat_index + 0.5) / 100 AS center_latitude, (lng_index + 0.5) / 100 AS center_longitude,
       CAST(sum(s) AS BIGINT) AS ride_starts, CAST(sum(e) AS BIGINT) AS ride_ends
FROM (SELECT CAST(floor(lat * 100) AS INTEGER) AS lat_index, CAST(floor(lng * 100) AS INTEGER) AS lng_index, s, e
      FROM (SELECT start_latitude AS lat, start_longitude AS lng, 1 AS s, 0 AS e FROM cycle_rides
            UNION ALL SELECT end_latitude, end_longitude, 0, 1 FROM cycle_rides))
GROUP BY lat_index, lng_index"""

_DATES_CTE = """,
starts AS (SELECT CAST(time_cycle_started AS DATE) AS d FROM cycles
           UNION ALL SELECT CAST(time_ride_started AS DATE) FROM cycle_rides),
dates AS (SELECT CAST(g AS DATE) AS date FROM (SELECT min(d) AS lo, max(d) AS hi FROM starts),
          generate_series(lo, hi, INTERVAL 1 DAY) t(g)),
date_dimension AS (
  SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS day_of_week,
         CAST(weekofyear(date) AS INTEGER) AS iso_week, isodow(date) IN (6, 7) AS is_weekend
  FROM dates)"""

DATE_DIMENSION_SQL = CYCLE_BASE_SQL + _DATES_CTE + " SELECT * FROM date_dimension"


def _dk(ts: str) -> str:
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER)"


DAILY_FLEET_METRICS_SQL = CYCLE_BASE_SQL + _DATES_CTE + f"""
SELECT d.date_key, CAST(coalesce(r.rides, 0) AS BIGINT) AS rides, r.revenue, r.distance,
       CAST(coalesce(r.active_vehicles, 0) AS BIGINT) AS active_vehicles,
       CAST(coalesce(c.cycles_started, 0) AS BIGINT) AS cycles_started,
       CAST(coalesce(c.open_cycles, 0) AS BIGINT) AS open_cycles, c.avg_cycle_duration
FROM date_dimension d
LEFT JOIN (SELECT {_dk('time_ride_started')} AS date_key, count(*) AS rides, CAST(sum(CAST(gross_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
                  CAST(sum(CAST(distance AS DECIMAL(38, 10))) AS DOUBLE) AS distance, count(DISTINCT vehicle_id) AS active_vehicles
           FROM cycle_rides GROUP BY 1) r USING (date_key)
LEFT JOIN (SELECT {_dk('time_cycle_started')} AS date_key, count(*) AS cycles_started,
                  count(*) FILTER (WHERE time_cycle_ended IS NULL) AS open_cycles,
                  avg(cycle_duration) AS avg_cycle_duration
           FROM cycles GROUP BY 1) c USING (date_key)"""

_CELL = "CAST(floor({0} * 100) AS INTEGER) || '_' || CAST(floor({1} * 100) AS INTEGER)"

HOURLY_DEMAND_BY_CELL_SQL = CYCLE_BASE_SQL + f"""
SELECT {_CELL.format('start_latitude', 'start_longitude')} AS start_cell_id,
       date_trunc('hour', time_ride_started) AS hour, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, CAST(sum(CAST(gross_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM cycle_rides GROUP BY 1, 2"""

GRID_ORIGIN_DESTINATION_SQL = CYCLE_BASE_SQL + f"""
SELECT *, start_cell_id = end_cell_id AS same_cell FROM (
  SELECT {_CELL.format('start_latitude', 'start_longitude')} AS start_cell_id,
         {_CELL.format('end_latitude', 'end_longitude')} AS end_cell_id,
         CAST(count(*) AS BIGINT) AS rides, CAST(sum(CAST(gross_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue, CAST(sum(CAST(distance AS DECIMAL(38, 10))) / count(distance) AS DOUBLE) AS avg_distance
  FROM cycle_rides GROUP BY 1, 2)"""

_UTILIZATION = f"""
SELECT vehicle_id, CAST(time_ride_started AS DATE) AS ride_date, CAST(count(*) AS BIGINT) AS rides,
       CAST(sum(CAST(gross_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue, CAST(sum(CAST(distance AS DECIMAL(38, 10))) AS DOUBLE) AS distance,
       CAST(sum({_SECS.format('time_ride_ended')} - {_SECS.format('time_ride_started')}) AS BIGINT) AS ride_seconds
FROM cycle_rides GROUP BY 1, 2"""

VEHICLE_DAILY_UTILIZATION_SQL = CYCLE_BASE_SQL + _UTILIZATION

TOP_VEHICLES_BY_REVENUE_SQL = CYCLE_BASE_SQL + """
SELECT ride_date, CAST(row_number() OVER (PARTITION BY ride_date ORDER BY revenue DESC, vehicle_id)
       AS INTEGER) AS rank, vehicle_id, revenue, rides
FROM (SELECT vehicle_id, CAST(time_ride_started AS DATE) AS ride_date,
             CAST(sum(CAST(gross_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
             CAST(count(*) AS BIGINT) AS rides
      FROM cycle_rides GROUP BY 1, 2) QUALIFY rank <= 10"""

RIDES_PER_CYCLE_HISTOGRAM_SQL = CYCLE_BASE_SQL + """
SELECT total_rides, time_cycle_ended IS NULL AS is_open, CAST(count(*) AS BIGINT) AS cycles,
       CAST(sum(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM cycles GROUP BY 1, 2"""

LONG_CYCLES_SQL = CYCLE_BASE_SQL + """
SELECT deployment_id, vehicle_id, time_cycle_started, time_cycle_ended, cycle_duration, total_rides,
       (cycle_duration - 604800) / 86400.0 AS days_over
FROM cycles WHERE cycle_duration > 604800"""

OPEN_CYCLES_SQL = CYCLE_BASE_SQL + f"""
SELECT vehicle_id, deployment_id, time_cycle_started,
       (SELECT {_SECS.format('max(event_time)')} FROM events) - {_SECS.format('time_cycle_started')} AS age_seconds,
       total_rides, total_amount
FROM cycles WHERE time_cycle_ended IS NULL"""

DEPLOYMENT_TO_FIRST_RIDE_SQL = CYCLE_BASE_SQL + f"""
SELECT c.deployment_id, c.vehicle_id, r.ride_id AS first_ride_id,
       {_SECS.format('r.time_ride_started')} - {_SECS.format('c.time_cycle_started')} AS wait_seconds
FROM cycles c JOIN (SELECT * FROM cycle_rides QUALIFY row_number() OVER
     (PARTITION BY deployment_id ORDER BY time_ride_started, ride_id) = 1) r USING (deployment_id)"""

IDLE_TIME_BETWEEN_CYCLES_SQL = CYCLE_BASE_SQL + f"""
SELECT deployment_id, vehicle_id, previous_deployment_id,
       {_SECS.format('time_cycle_started')} - {_SECS.format('prev_end')} AS off_street_seconds
FROM (SELECT *, lag(deployment_id) OVER w AS previous_deployment_id, lag(time_cycle_ended) OVER w AS prev_end
      FROM cycles WINDOW w AS (PARTITION BY vehicle_id ORDER BY time_cycle_started, deployment_id))
WHERE previous_deployment_id IS NOT NULL"""

CYCLE_PRODUCTIVITY_SQL = CYCLE_BASE_SQL + f"""
SELECT c.deployment_id, c.vehicle_id, c.cycle_duration,
       CAST(coalesce(r.s, 0) AS BIGINT) AS ride_seconds,
       coalesce(r.s, 0) / c.cycle_duration AS riding_share,
       coalesce(c.total_amount, 0) * 3600 / c.cycle_duration AS revenue_per_hour
FROM cycles c LEFT JOIN (SELECT deployment_id,
     sum({_SECS.format('time_ride_ended')} - {_SECS.format('time_ride_started')}) AS s
     FROM cycle_rides GROUP BY 1) r USING (deployment_id)
WHERE c.cycle_duration > 0"""
