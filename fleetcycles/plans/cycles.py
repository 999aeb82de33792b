"""Vehicle timelines, cycle labelling, cycles and the published ride table.

A cycle is a deployment, the rides after it, and the pickup that closes it, if
any.  It starts when the deployment task is resolved and ends when the pickup
task is created; a ride belongs to it by start time alone.

The three clean feeds are merged into one timeline per vehicle, ordered by
event time, then deployment before ride before pickup, then event id.  Every
event is labelled by the first rule that matches:

* a ride or pickup with no deployment before it: ``no_deployment``;
* a pickup whose previous boundary is a pickup: ``repeated_pickup``;
* a ride whose previous boundary is a pickup: ``after_pickup``;
* a deployment or ride whose next boundary is a deployment: ``superseded``;
* otherwise ``kept``.

A boundary is a deployment or a pickup; previous and next mean nearest strictly
before or after.  Kept events take their deployment from themselves or their
previous boundary and their pickup from themselves or their next boundary.
Events are scanned in time buckets of each vehicle (see ``ordered_scan``), and
the cycle metrics are a grouped aggregate of the kept events, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import diff_seconds, exact_sum, haversine_m
from ..operators.frames import merge_by_name, rename_columns
from ..operators.ordered_scan import AFTER, BEFORE, Fill, ordered_scan, time_bucket
from ..session import stage
from .quality import FEEDS_SQL, load_clean

# Order of event types at the same instant: deployment, then ride, then pickup.
TYPE_RANK = {"deployments": 0, "rides": 1, "pickups": 2}
ORDER = ["event_time", "type_rank", "event_id"]
# Width of the time buckets that every per-vehicle scan is split into, whatever
# the size of the data.  A vehicle's events of one bucket meet in one task, and
# each bucket with events adds one row to the summary.  A usual vehicle has few events
# a day, so days would make nearly as many summary rows as there are events; with four
# days the summary is small, and a busy vehicle still spreads over about 90 tasks a year.
DEFAULT_BUCKET_SECONDS = 4 * 86400

# Business names of the feed columns.
DEPLOYMENT_NAMES = {"task_id": "deployment_id",
                    "time_task_created": "time_deployment_created",
                    "time_task_resolved": "time_cycle_started"}
PICKUP_NAMES = {"task_id": "pickup_id",
                "time_task_created": "time_cycle_ended",
                "time_task_resolved": "time_pickup_done"}
RIDE_NAMES = {"time_ride_start": "time_ride_started",
              "time_ride_end": "time_ride_ended",
              "start_lat": "start_latitude", "start_lng": "start_longitude",
              "end_lat": "end_latitude", "end_lng": "end_longitude"}

CYCLE_COLUMNS = ["vehicle_id", "deployment_id", "qr_code", "time_deployment_created",
                 "time_cycle_started", "time_cycle_ended", "time_pickup_done", "total_rides",
                 "total_amount", "total_distance", "cycle_duration", "deployment_duration",
                 "pickup_duration"]
CYCLE_RIDE_COLUMNS = ["ride_id", "vehicle_id", "qr_code", "deployment_id", "pickup_id",
                      "time_ride_started", "time_ride_ended", "start_latitude", "end_latitude",
                      "start_longitude", "end_longitude", "gross_amount", "distance"]


def ride_measures(rides: DataFrame) -> DataFrame:
    """Add ``distance`` (metres) and ``ride_duration`` (whole seconds) to clean rides."""
    return rides.withColumns({
        "distance": haversine_m("start_lat", "start_lng", "end_lat", "end_lng"),
        "ride_duration": diff_seconds("time_ride_start", "time_ride_end"),
    })


def _tag(df: DataFrame, event_type: str, id_col: str, time_col: str) -> DataFrame:
    return df.withColumns({
        "event_type": F.lit(event_type),
        "event_id": F.col(id_col),
        "event_time": F.col(time_col),
        "type_rank": F.lit(TYPE_RANK[event_type]),
    })


def build_timeline(deployments: DataFrame, pickups: DataFrame, rides: DataFrame) -> DataFrame:
    """Union of the clean feeds under business names, tagged as timeline events.

    Each row keeps the payload later steps need (creation and pickup-done
    times, QR code, ride positions and amount), so nothing has to be joined back
    after the shuffle.
    """
    d = _tag(rename_columns(deployments, DEPLOYMENT_NAMES), "deployments",
             "deployment_id", "time_cycle_started")
    p = _tag(rename_columns(pickups, PICKUP_NAMES), "pickups", "pickup_id", "time_cycle_ended")
    r = _tag(rename_columns(rides, RIDE_NAMES), "rides", "ride_id", "time_ride_started")
    base = ["vehicle_id", "event_type", "event_id", "event_time", "type_rank"]
    return merge_by_name([
        d.select(*base, "time_deployment_created"),
        p.select(*base, "qr_code", "time_pickup_done"),
        r.select(*base, "time_ride_ended", "start_latitude", "end_latitude",
                 "start_longitude", "end_longitude", "gross_amount"),
    ])


def _with_distance(timeline: DataFrame) -> DataFrame:
    """Add the distance of rides, which takes less to compute than to move or store."""
    return timeline.withColumn("distance", haversine_m("start_latitude", "start_longitude", "end_latitude", "end_longitude"))


def _point(*payload: str):
    """Struct that orders like the timeline, with payload fields after the order."""
    return F.struct(*[F.col(c) for c in ORDER], F.col("event_type"),
                    *[F.col(c) for c in payload])


def scan_timeline(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  with_position: bool = False, only_labels: bool = False, stored: bool = False) -> DataFrame:
    """Add the nearest deployments, pickups and boundaries around each event.

    With ``only_labels`` there is just what ``label_events`` needs: the boundaries,
    and the time of the last deployment.  ``stored`` events are cheap to read twice.
    """
    is_d = F.col("event_type") == "deployments"
    is_p = F.col("event_type") == "pickups"
    fills = [
        Fill("last_deployment", F.when(is_d, _point()), BEFORE, inclusive=True),
        Fill("next_pickup", F.when(is_p, _point("qr_code")), AFTER, inclusive=True),
        Fill("prev_boundary", F.when(is_d | is_p, _point()), BEFORE, inclusive=False),
        Fill("next_boundary", F.when(is_d | is_p, _point("qr_code")), AFTER, inclusive=False),
    ]
    if only_labels:
        fills = [Fill("last_deployment", F.when(is_d, F.struct("event_time")), BEFORE, inclusive=True), *fills[2:]]
    bucketed = events.withColumn("_bucket", time_bucket("event_time", bucket_seconds))
    scanned = ordered_scan(bucketed, "vehicle_id", "_bucket", ORDER, fills,
                           position="position" if with_position else None, materialize_input=not stored)
    return scanned.drop("_bucket")


def label_events(scanned: DataFrame) -> DataFrame:
    """Add ``status``, and the cycle's ``deployment_id``/``pickup_id`` for kept events."""
    t = F.col("event_type")
    is_d, is_p, is_r = t == "deployments", t == "pickups", t == "rides"
    prev_type = F.col("prev_boundary.event_type")
    next_type = F.col("next_boundary.event_type")
    status = (F.when((is_r | is_p) & F.col("last_deployment").isNull(), "no_deployment")
              .when(is_p & (prev_type == "pickups"), "repeated_pickup")
              .when(is_r & (prev_type == "pickups"), "after_pickup")
              .when((is_d | is_r) & (next_type == "deployments"), "superseded")
              .otherwise("kept"))
    kept = F.col("status") == "kept"
    next_pickup = next_type == "pickups"
    return scanned.withColumn("status", status).withColumns({
        "deployment_id": F.when(kept, F.when(is_d, F.col("event_id"))
                                .otherwise(F.col("prev_boundary.event_id"))),
        "pickup_id": F.when(kept, F.when(is_p, F.col("event_id"))
                            .when(next_pickup, F.col("next_boundary.event_id"))),
        "cycle_qr_code": F.when(kept, F.when(is_p, F.col("qr_code"))
                                .when(next_pickup, F.col("next_boundary.qr_code"))),
    })


def labelled_timeline(clean: dict[str, DataFrame], bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      with_position: bool = False, stored: bool = False) -> DataFrame:
    """Every clean event with its status and cycle.

    ``stored`` feeds are cheap to read twice: files, cached rows, or rows right out of
    ``clean_rows``, whose one shuffle Spark uses for both reads.
    """
    events = build_timeline(clean["deployments"], clean["pickups"], clean["rides"])
    return _with_distance(label_events(scan_timeline(events, bucket_seconds, with_position, only_labels=True, stored=stored)))


def stored_timeline(clean: dict[str, DataFrame], stored: bool = False, kept_without: Sequence[str] | None = None) -> DataFrame:
    """The labelled timeline, computed once, for jobs that read it more than once.

    With ``kept_without`` it has only kept events, and not the columns named there.
    """
    lab = labelled_timeline(clean, stored=stored)
    if kept_without is not None:
        lab = lab.where(F.col("status") == "kept").drop(*kept_without)
    return _with_distance(stage(lab.drop("last_deployment", "prev_boundary", "next_boundary", "distance")))


def _with_durations(cycles: DataFrame) -> DataFrame:
    return cycles.withColumns({
        "cycle_duration": diff_seconds("time_cycle_started", "time_cycle_ended"),
        "deployment_duration": diff_seconds("time_deployment_created", "time_cycle_started"),
        "pickup_duration": diff_seconds("time_cycle_ended", "time_pickup_done"),
    })


def cycles_from_labelled(labelled: DataFrame, with_pickup: bool = False) -> DataFrame:
    """One row per kept deployment with ride count, revenue, distance and durations.

    ``with_pickup`` adds the id of the closing pickup (NULL if open).
    """
    kept = labelled.where(F.col("status") == "kept")
    t = F.col("event_type")
    agg = kept.groupBy("vehicle_id", "deployment_id").agg(
        F.max("qr_code").alias("qr_code"),
        F.max("time_deployment_created").alias("time_deployment_created"),
        F.max(F.when(t == "deployments", F.col("event_time"))).alias("time_cycle_started"),
        F.max(F.when(t == "pickups", F.col("event_time"))).alias("time_cycle_ended"),
        F.max("time_pickup_done").alias("time_pickup_done"),
        F.max(F.when(t == "pickups", F.col("event_id"))).alias("pickup_id"),
        F.count_if(t == "rides").alias("total_rides"),
        exact_sum("gross_amount").alias("total_amount"),
        exact_sum("distance").alias("total_distance"),
    )
    return _with_durations(agg).select(*CYCLE_COLUMNS, *(["pickup_id"] if with_pickup else []))


def cycles_from_clean(clean: dict[str, DataFrame], stored: bool = False) -> DataFrame:
    """The cycles of ``cycles_from_labelled``, for jobs that need nothing else of the timeline.

    All that happens to a deployment follows from the boundary before each event: its rides
    and its pickup have it there, and so has the deployment that supersedes it.  So events are
    scanned once, in one direction, and rides are moved without ids and positions.
    ``stored`` is as in ``labelled_timeline``.
    """
    is_d, is_r, is_p = [F.col("type_rank") == TYPE_RANK[t] for t in ("deployments", "rides", "pickups")]
    events = _with_distance(build_timeline(clean["deployments"], clean["pickups"], clean["rides"])).select(
        "vehicle_id", "event_time", "type_rank", F.when(~is_r, F.col("event_id")).alias("event_id"),
        "time_deployment_created", "qr_code", "time_pickup_done", "gross_amount", "distance")
    boundary = Fill("boundary", F.when(~is_r, F.struct(*ORDER)), BEFORE, inclusive=False)
    scanned = ordered_scan(events.withColumn("_bucket", time_bucket("event_time", DEFAULT_BUCKET_SECONDS)),
                           "vehicle_id", "_bucket", ORDER, [boundary], materialize_input=not stored)
    # A deployment counts for itself and for the one right before it, any other event only for the latter.
    own = F.when(is_d, F.struct("event_id", "event_time", F.lit(False).alias("superseded")))
    before = F.when(F.col("boundary.type_rank") == TYPE_RANK["deployments"],
                    F.struct("boundary.event_id", "boundary.event_time", is_d.alias("superseded")))
    agg = scanned.withColumn("start", F.explode(F.array_compact(F.array(own, before)))).groupBy(
        "vehicle_id", F.col("start.event_id").alias("deployment_id"), F.col("start.event_time").alias("time_cycle_started")).agg(
        F.max("qr_code").alias("qr_code"),
        F.max("time_deployment_created").alias("time_deployment_created"),
        F.max(F.when(is_p, F.col("event_time"))).alias("time_cycle_ended"),
        F.max("time_pickup_done").alias("time_pickup_done"),
        F.count_if(is_r).alias("total_rides"),
        exact_sum("gross_amount").alias("total_amount"),
        exact_sum("distance").alias("total_distance"),
        F.bool_or("start.superseded").alias("superseded"))
    return _with_durations(agg.where(~F.col("superseded"))).select(*CYCLE_COLUMNS)


def cycle_rides_from_labelled(labelled: DataFrame, columns: Sequence[str] = CYCLE_RIDE_COLUMNS) -> DataFrame:
    """Every kept ride with its cycle ids, the closing pickup's QR code and distance, or just ``columns`` of these."""
    rides = labelled.where((F.col("status") == "kept") & (F.col("event_type") == "rides"))
    source = {"ride_id": "event_id", "qr_code": "cycle_qr_code", "time_ride_started": "event_time"}
    return rides.select(*[F.col(source.get(c, c)).alias(c) for c in columns])


def audit_cycles(labelled: DataFrame, clean: dict[str, DataFrame], cycles: DataFrame,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Violations of the seven invariants of the cycle model; all should be 0."""
    kept = labelled.where(F.col("status") == "kept")
    # Timeline rows count +1 and clean feed rows -1, so the sum is the difference.
    balance = merge_by_name([labelled.select(F.lit(1).alias("n"))]
                            + [df.select(F.lit(-1).alias("n")) for df in clean.values()])
    union_rows = balance.agg(F.abs(F.sum("n")).alias("violations"))
    no_dep = kept.agg(F.count_if(F.col("deployment_id").isNull()).alias("violations"))
    many_pickups = (kept.groupBy("deployment_id")
                    .agg(F.count_distinct("pickup_id").alias("n"))
                    .agg(F.count_if(F.col("n") > 1).alias("violations")))
    many_deps = (kept.where(F.col("pickup_id").isNotNull()).groupBy("pickup_id")
                 .agg(F.count_distinct("deployment_id").alias("n"))
                 .agg(F.count_if(F.col("n") > 1).alias("violations")))
    prev_kept = Fill("prev_kept", _point(), BEFORE, inclusive=False)
    after = ordered_scan(kept.select("vehicle_id", *ORDER, "event_type")
                         .withColumn("_bucket", time_bucket("event_time", bucket_seconds)),
                         "vehicle_id", "_bucket", ORDER, [prev_kept])
    ride_after_pickup = after.agg(F.count_if(
        (F.col("event_type") == "rides")
        & (F.col("prev_kept.event_type") == "pickups")).alias("violations"))
    vs = merge_by_name([
        cycles.select(F.lit(1).alias("n")),
        kept.where(F.col("event_type") == "deployments").select(F.lit(-1).alias("n"))])
    cycle_rows = vs.agg(F.abs(F.sum("n")).alias("violations"))
    negative = cycles.agg(F.count_if(F.col("cycle_duration") < 0).alias("violations"))
    named = [("union_row_count", union_rows), ("event_without_deployment", no_dep),
             ("deployment_with_many_pickups", many_pickups),
             ("pickup_with_many_deployments", many_deps),
             ("ride_directly_after_pickup", ride_after_pickup),
             ("cycle_rows_vs_deployments", cycle_rows),
             ("negative_cycle_duration", negative)]
    return merge_by_name([df.select(F.lit(n).alias("check"),
                                    F.coalesce(F.col("violations"), F.lit(0)).cast("long")
                                    .alias("violations"))
                          for n, df in named])


def summarize_anomalies(labelled: DataFrame) -> DataFrame:
    """Events and vehicles per event type and status, with the type's share."""
    from pyspark.sql import Window
    counts = labelled.groupBy("event_type", "status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("vehicle_id").alias("vehicles"))
    per_type = Window.partitionBy("event_type")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(per_type))


# Queries over a data folder holding the raw feed tables.

def _labelled(spark: SparkSession, data_dir: str, with_position: bool = False):
    clean = load_clean(spark, data_dir)
    return clean, labelled_timeline(clean, with_position=with_position, stored=True)


def _shared_labelled(spark: SparkSession, data_dir: str):
    """Clean feeds and the labelled timeline, stored for jobs with several branches."""
    clean = {name: stage(df) for name, df in load_clean(spark, data_dir).items()}
    return clean, stored_timeline(clean, stored=True)


def vehicle_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered event timeline per vehicle from the three clean feeds."""
    clean = load_clean(spark, data_dir)
    events = build_timeline(clean["deployments"], clean["pickups"], clean["rides"])
    events = events.withColumn("_bucket", time_bucket("event_time", DEFAULT_BUCKET_SECONDS))
    ranked = ordered_scan(events, "vehicle_id", "_bucket", ORDER, [], position="position")
    return ranked.select("vehicle_id", "event_type", "event_id", "event_time", "position")


def timeline_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the nearest deployment at or before and pickup at or after it."""
    clean = load_clean(spark, data_dir)
    events = build_timeline(clean["deployments"], clean["pickups"], clean["rides"])
    s = scan_timeline(events)
    is_boundary = F.col("event_type").isin("deployments", "pickups")
    return s.select(
        "vehicle_id", "event_type", "event_id", "event_time",
        F.col("last_deployment.event_id").alias("deployment_id"),
        F.col("last_deployment.event_time").alias("time_cycle_started"),
        F.col("next_pickup.event_id").alias("pickup_id"),
        F.col("next_pickup.qr_code").alias("qr_code"),
        F.col("next_pickup.event_time").alias("time_cycle_ended"),
        F.when(is_boundary, F.col("event_type"))
        .otherwise(F.col("prev_boundary.event_type")).alias("previous_boundary_type"))


def event_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timeline event labelled kept or with its anomaly, and its cycle."""
    _, lab = _labelled(spark, data_dir)
    return lab.select("vehicle_id", "event_type", "event_id", "event_time", "status",
                      "deployment_id", "pickup_id")


def ride_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and duration of every clean ride."""
    rides = load_clean(spark, data_dir)["rides"]
    return ride_measures(rides).select("ride_id", "vehicle_id", "distance", "ride_duration")


def ride_cycle_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean ride with the cycle it belongs to by start time, or why it has none."""
    _, lab = _labelled(spark, data_dir)
    return (lab.where(F.col("event_type") == "rides")
            .select(F.col("event_id").alias("ride_id"), "vehicle_id",
                    F.col("event_time").alias("time_ride_started"), "status",
                    "deployment_id", "pickup_id"))


def cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle cycle, deployment to pickup, with its metrics."""
    _, lab = _labelled(spark, data_dir)
    return cycles_from_labelled(lab)


def cycle_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published ride table: every ride kept in a cycle."""
    _, lab = _labelled(spark, data_dir)
    return cycle_rides_from_labelled(lab)


def cycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invariant checks of the built cycles; every count should be zero."""
    clean, lab = _shared_labelled(spark, data_dir)
    return audit_cycles(lab, clean, cycles_from_labelled(lab))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events set aside per event type and anomaly reason, kept included."""
    _, lab = _labelled(spark, data_dir)
    return summarize_anomalies(lab)


# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.  It
# labels boundaries with lag/lead over deployments and pickups only, and places
# rides with ASOF joins on a single ordering key, a different route to the
# same answer.  okey orders events of one vehicle by time, then type.



TIMELINE_CTES = """
events AS (
  SELECT vehicle_id, 'deployments' AS event_type, task_id AS event_id,
         time_task_resolved AS event_time, 0 AS type_rank FROM clean_deployments
  UNION ALL SELECT vehicle_id, 'pickups', task_id, time_task_created, 2 FROM clean_pickups
  UNION ALL SELECT vehicle_id, 'rides', ride_id, time_ride_start, 1 FROM clean_rides),
keyed AS (SELECT *, epoch_us(event_time) * 4 + type_rank AS okey FROM events),
bounds AS (
  SELECT *, lag(event_type) OVER w AS prev_type, lag(event_id) OVER w AS prev_id,
         lead(event_type) OVER w AS next_type, lead(event_id) OVER w AS next_id,
         count(*) FILTER (WHERE event_type = 'deployments') OVER (w ROWS UNBOUNDED PRECEDING) AS deps_so_far
  FROM keyed WHERE event_type <> 'rides'
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, type_rank, event_id)),
last_bound AS (SELECT * FROM bounds QUALIFY row_number() OVER (PARTITION BY vehicle_id, okey ORDER BY event_id DESC) = 1),
first_bound AS (SELECT * FROM bounds QUALIFY row_number() OVER (PARTITION BY vehicle_id, okey ORDER BY event_id) = 1),
last_dep AS (SELECT * FROM bounds WHERE event_type = 'deployments'
             QUALIFY row_number() OVER (PARTITION BY vehicle_id, okey ORDER BY event_id DESC) = 1),
first_pick AS (SELECT * FROM bounds WHERE event_type = 'pickups'
               QUALIFY row_number() OVER (PARTITION BY vehicle_id, okey ORDER BY event_id) = 1),
ride_ctx AS (
  SELECT r.*, pb.event_type AS prev_type, pb.event_id AS prev_id,
         nb.event_type AS next_type, nb.event_id AS next_id, ld.event_id AS dep_id
  FROM keyed r
  ASOF LEFT JOIN last_bound pb ON r.vehicle_id = pb.vehicle_id AND r.okey > pb.okey
  ASOF LEFT JOIN first_bound nb ON r.vehicle_id = nb.vehicle_id AND r.okey < nb.okey
  ASOF LEFT JOIN last_dep ld ON r.vehicle_id = ld.vehicle_id AND r.okey > ld.okey
  WHERE r.event_type = 'rides'),
status_rows AS (
  SELECT vehicle_id, event_type, event_id, event_time,
         CASE WHEN dep_id IS NULL THEN 'no_deployment'
              WHEN prev_type = 'pickups' THEN 'after_pickup'
              WHEN next_type = 'deployments' THEN 'superseded' ELSE 'kept' END AS status,
         prev_id, next_type, next_id
  FROM ride_ctx
  UNION ALL
  SELECT vehicle_id, event_type, event_id, event_time,
         CASE WHEN event_type = 'pickups' AND deps_so_far = 0 THEN 'no_deployment'
              WHEN event_type = 'pickups' AND prev_type = 'pickups' THEN 'repeated_pickup'
              WHEN event_type = 'deployments' AND next_type = 'deployments' THEN 'superseded'
              ELSE 'kept' END,
         prev_id, next_type, next_id
  FROM bounds),
event_status AS (
  SELECT vehicle_id, event_type, event_id, event_time, status,
         CASE WHEN status = 'kept' THEN
              CASE WHEN event_type = 'deployments' THEN event_id ELSE prev_id END END AS deployment_id,
         CASE WHEN status = 'kept' THEN
              CASE WHEN event_type = 'pickups' THEN event_id
                   WHEN next_type = 'pickups' THEN next_id END END AS pickup_id
  FROM status_rows),
ride_measures AS (
  SELECT *, 2 * 6371000.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance,
         epoch_us(time_ride_end) // 1000000 - epoch_us(time_ride_start) // 1000000 AS ride_duration
  FROM (SELECT *, CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END AS a FROM (
    SELECT *, pow(sin(radians(end_lat - start_lat) / 2), 2)
              + cos(radians(start_lat)) * cos(radians(end_lat))
                * pow(sin(radians(end_lng - start_lng) / 2), 2) AS a0
    FROM clean_rides))),
cycle_rides AS (
  SELECT r.ride_id, r.vehicle_id, p.qr_code, s.deployment_id, s.pickup_id,
         r.time_ride_start AS time_ride_started, r.time_ride_end AS time_ride_ended,
         r.start_lat AS start_latitude, r.end_lat AS end_latitude,
         r.start_lng AS start_longitude, r.end_lng AS end_longitude, r.gross_amount, r.distance
  FROM event_status s JOIN ride_measures r ON s.event_id = r.ride_id
  LEFT JOIN clean_pickups p ON p.task_id = s.pickup_id
  WHERE s.event_type = 'rides' AND s.status = 'kept'),
cycles AS (
  SELECT d.vehicle_id, d.task_id AS deployment_id, p.qr_code,
         d.time_task_created AS time_deployment_created, d.time_task_resolved AS time_cycle_started,
         p.time_task_created AS time_cycle_ended, p.time_task_resolved AS time_pickup_done,
         CAST(coalesce(r.n, 0) AS BIGINT) AS total_rides, r.amount AS total_amount,
         r.dist AS total_distance,
         epoch_us(p.time_task_created) // 1000000 - epoch_us(d.time_task_resolved) // 1000000 AS cycle_duration,
         epoch_us(d.time_task_resolved) // 1000000 - epoch_us(d.time_task_created) // 1000000 AS deployment_duration,
         epoch_us(p.time_task_resolved) // 1000000 - epoch_us(p.time_task_created) // 1000000 AS pickup_duration
  FROM event_status s JOIN clean_deployments d ON s.event_id = d.task_id
  LEFT JOIN clean_pickups p ON p.task_id = s.pickup_id
  LEFT JOIN (SELECT deployment_id, count(*) AS n, CAST(sum(CAST(gross_amount AS DECIMAL(38, 10))) AS DOUBLE) AS amount, CAST(sum(CAST(distance AS DECIMAL(38, 10))) AS DOUBLE) AS dist
             FROM cycle_rides GROUP BY deployment_id) r ON r.deployment_id = d.task_id
  WHERE s.event_type = 'deployments' AND s.status = 'kept')
"""

CYCLE_BASE_SQL = f"WITH {FEEDS_SQL}, {TIMELINE_CTES}"

VEHICLE_TIMELINE_SQL = CYCLE_BASE_SQL + """
SELECT vehicle_id, event_type, event_id, event_time,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time, type_rank, event_id) AS position
FROM events"""

TIMELINE_FILLS_SQL = CYCLE_BASE_SQL + """
SELECT e.vehicle_id, e.event_type, e.event_id, e.event_time,
       CASE WHEN e.event_type = 'deployments' THEN e.event_id ELSE d.event_id END AS deployment_id,
       CASE WHEN e.event_type = 'deployments' THEN e.event_time ELSE d.event_time END AS time_cycle_started,
       CASE WHEN e.event_type = 'pickups' THEN e.event_id ELSE p.event_id END AS pickup_id,
       CASE WHEN e.event_type = 'pickups' THEN cp.qr_code ELSE pp.qr_code END AS qr_code,
       CASE WHEN e.event_type = 'pickups' THEN e.event_time ELSE p.event_time END AS time_cycle_ended,
       CASE WHEN e.event_type = 'rides' THEN b.event_type ELSE e.event_type END AS previous_boundary_type
FROM keyed e
ASOF LEFT JOIN last_dep d ON e.vehicle_id = d.vehicle_id AND e.okey > d.okey
ASOF LEFT JOIN first_pick p ON e.vehicle_id = p.vehicle_id AND e.okey < p.okey
ASOF LEFT JOIN last_bound b ON e.vehicle_id = b.vehicle_id AND e.okey > b.okey
LEFT JOIN clean_pickups cp ON cp.task_id = e.event_id AND e.event_type = 'pickups'
LEFT JOIN clean_pickups pp ON pp.task_id = p.event_id"""

EVENT_STATUS_SQL = CYCLE_BASE_SQL + " SELECT * FROM event_status"

RIDE_METRICS_SQL = CYCLE_BASE_SQL + " SELECT ride_id, vehicle_id, distance, ride_duration FROM ride_measures"

RIDE_CYCLE_MATCH_SQL = CYCLE_BASE_SQL + """
SELECT event_id AS ride_id, vehicle_id, event_time AS time_ride_started, status, deployment_id, pickup_id
FROM event_status WHERE event_type = 'rides'"""

CYCLES_SQL = CYCLE_BASE_SQL + " SELECT * FROM cycles"

CYCLE_RIDES_SQL = CYCLE_BASE_SQL + " SELECT * FROM cycle_rides"

ANOMALY_SUMMARY_SQL = CYCLE_BASE_SQL + """
SELECT event_type, status, events, vehicles, events / sum(events) OVER (PARTITION BY event_type) AS share
FROM (SELECT event_type, status, CAST(count(*) AS BIGINT) AS events,
             CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles
      FROM event_status GROUP BY event_type, status)"""

CYCLE_AUDIT_SQL = CYCLE_BASE_SQL + """,
kept AS (SELECT * FROM event_status WHERE status = 'kept'),
kept_order AS (SELECT *, lag(event_type) OVER (PARTITION BY vehicle_id ORDER BY event_time,
               CASE event_type WHEN 'deployments' THEN 0 WHEN 'rides' THEN 1 ELSE 2 END, event_id) AS prev_type
               FROM kept)
SELECT 'union_row_count' AS "check", CAST(abs((SELECT count(*) FROM events)
  - (SELECT count(*) FROM clean_deployments) - (SELECT count(*) FROM clean_pickups)
  - (SELECT count(*) FROM clean_rides)) AS BIGINT) AS violations
UNION ALL SELECT 'event_without_deployment', CAST(count(*) AS BIGINT) FROM kept WHERE deployment_id IS NULL
UNION ALL SELECT 'deployment_with_many_pickups', CAST(count(*) AS BIGINT) FROM
  (SELECT deployment_id FROM kept GROUP BY deployment_id HAVING count(DISTINCT pickup_id) > 1)
UNION ALL SELECT 'pickup_with_many_deployments', CAST(count(*) AS BIGINT) FROM
  (SELECT pickup_id FROM kept WHERE pickup_id IS NOT NULL GROUP BY pickup_id HAVING count(DISTINCT deployment_id) > 1)
UNION ALL SELECT 'ride_directly_after_pickup', CAST(count(*) AS BIGINT) FROM kept_order
  WHERE event_type = 'rides' AND prev_type = 'pickups'
UNION ALL SELECT 'cycle_rows_vs_deployments', CAST(abs((SELECT count(*) FROM cycles)
  - (SELECT count(*) FROM kept WHERE event_type = 'deployments')) AS BIGINT)
UNION ALL SELECT 'negative_cycle_duration', CAST(count(*) AS BIGINT) FROM cycles WHERE cycle_duration < 0"""
