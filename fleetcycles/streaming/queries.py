"""Stream jobs run over a data folder of landed feed tables.

Each reads the tables as streams, runs to the end of the available input with
its own checkpoint in a new folder under the shared checkpoint root, and
returns the job's final output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.activity import LOOKUP_ACTIVITY_FEEDS_SQL
from ..plans.cycles import (
    CYCLE_BASE_SQL, cycle_rides_from_labelled, cycles_from_labelled, stored_timeline)
from ..plans.quality import FEEDS_SQL, RIDE_REJECTS_SQL, load_clean
from ..session import run_folder, stage
from ..sources.feeds import FEEDS, RIDES, feed_path
from .jobs import (
    closed_cycles_stream, cycle_stream, cycle_updates, dedup_stream, hourly_ride_metrics_stream, lookup_stream,
    quality_stream, task_quality_stream, vehicle_states)


def _sources(data_dir: str) -> dict[str, str]:
    return {name: feed_path(data_dir, name) for name in FEEDS}


def stream_ride_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides validated as they stream in; the settled rejects."""
    return quality_stream(spark, RIDES, feed_path(data_dir, "rides"),
                          run_folder(spark, "stream_ride_quality"))


def stream_task_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployment and pickup tasks validated as they stream in; the settled rejects."""
    return task_quality_stream(spark, _sources(data_dir), run_folder(spark, "stream_task_quality"))


def stream_dedup_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride stream without re-delivered copies."""
    return dedup_stream(spark, feed_path(data_dir, "rides"), run_folder(spark, "stream_dedup_rides"))


def stream_hourly_ride_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly ride counts, revenue and distance maintained as rides stream in."""
    return hourly_ride_metrics_stream(spark, feed_path(data_dir, "rides"),
                                      run_folder(spark, "stream_hourly_ride_metrics"))


def stream_closed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles built from the streamed feeds, each emitted once closed."""
    return closed_cycles_stream(spark, _sources(data_dir), run_folder(spark, "stream_closed_cycles"))


def stream_vehicle_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving table of each vehicle's latest cycle, upserted per batch."""
    root = run_folder(spark, "stream_vehicle_state_upsert")
    cycle_stream(spark, _sources(data_dir), root, outputs=("state",))
    return vehicle_states(spark, root)


def stream_cycle_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provisional state of open cycles (rides, revenue, distance so far) per batch."""
    root = run_folder(spark, "stream_cycle_updates")
    cycle_stream(spark, _sources(data_dir), root, outputs=("updates",))
    return cycle_updates(spark, root)


def stream_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests answered as they stream in against the published tables."""
    lab = stored_timeline(load_clean(spark, data_dir))
    return lookup_stream(spark, feed_path(data_dir, "lookups"), stage(cycles_from_labelled(lab)),
                         cycle_rides_from_labelled(lab), run_folder(spark, "stream_lookup_responses"))


# Reference SQL (DuckDB) for the final results of the stream jobs, which equal
# batch results over the same tables.

STREAM_RIDE_QUALITY_SQL = RIDE_REJECTS_SQL

STREAM_TASK_QUALITY_SQL = f"""WITH {FEEDS_SQL}
SELECT 'deployments' AS feed, task_id, vehicle_id, quality_checks FROM checked_deployments
WHERE len(quality_checks) > 0
UNION ALL SELECT 'pickups', task_id, vehicle_id, quality_checks FROM checked_pickups
WHERE len(quality_checks) > 0"""

STREAM_DEDUP_RIDES_SQL = f"WITH {FEEDS_SQL} SELECT DISTINCT * FROM typed_rides"

STREAM_HOURLY_RIDE_METRICS_SQL = CYCLE_BASE_SQL + """
SELECT date_trunc('hour', time_ride_start) AS hour_start, CAST(count(*) AS BIGINT) AS rides,
       CAST(sum(CAST(gross_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue, CAST(sum(CAST(distance AS DECIMAL(38, 10))) AS DOUBLE) AS distance
FROM ride_measures GROUP BY 1"""

STREAM_CLOSED_CYCLES_SQL = CYCLE_BASE_SQL + " SELECT * FROM cycles WHERE time_cycle_ended IS NOT NULL"

STREAM_VEHICLE_STATE_UPSERT_SQL = CYCLE_BASE_SQL + """
SELECT vehicle_id, deployment_id, time_cycle_started, total_rides, total_amount,
       time_cycle_ended IS NULL AS is_open
FROM cycles QUALIFY row_number() OVER (PARTITION BY vehicle_id
     ORDER BY time_cycle_started DESC, deployment_id DESC) = 1"""

STREAM_LOOKUP_RESPONSES_SQL = (
    "SELECT request_id, position, item_kind, ride_id, deployment_id, time_ride_started, "
    "time_cycle_started FROM (" + LOOKUP_ACTIVITY_FEEDS_SQL + ")")
