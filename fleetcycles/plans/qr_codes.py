"""QR-code history and sharing across vehicles.

A vehicle's QR code comes only from its pickups, and codes move: a vehicle can
get a new code, and an old code can show up on another vehicle.  A lookup by
code can therefore span vehicles; these jobs show where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.ordered_scan import AFTER, BEFORE, Fill, ordered_scan, time_bucket
from ..session import materialize
from .cycles import CYCLE_BASE_SQL
from .quality import load_clean

DAY_SECONDS = 86400


def code_history(pickups: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Runs of the same QR code per vehicle as validity periods (type 2 history).

    Pickups are ordered per vehicle by creation time, then task id.  A run
    starts where the code differs from the previous pickup's; runs are then
    numbered and each is valid until the next run starts.
    """
    order = ["time_task_created", "task_id"]
    staged = pickups.withColumn("_bucket", time_bucket("time_task_created", bucket_seconds))
    prev = Fill("prev", F.struct(*[F.col(c) for c in order], F.col("qr_code")), BEFORE, False)
    scanned = ordered_scan(staged, "vehicle_id", "_bucket", order, [prev])
    starts = scanned.where(F.col("prev").isNull()
                           | ~F.col("prev.qr_code").eqNullSafe(F.col("qr_code")))
    nxt = Fill("next", F.struct(*[F.col(c) for c in order]), AFTER, False)
    runs = ordered_scan(starts.drop("prev"), "vehicle_id", "_bucket", order, [nxt],
                        position="version")
    return runs.select(
        "vehicle_id", F.col("version").cast("int").alias("version"), "qr_code",
        F.col("time_task_created").alias("valid_from"),
        F.col("next.time_task_created").alias("valid_to"),
        F.col("next").isNull().alias("is_current"))


def qr_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's QR codes as validity periods."""
    return code_history(load_clean(spark, data_dir)["pickups"])


def shared_codes(pickups: DataFrame) -> DataFrame:
    """QR codes carried by two or more vehicles, with the vehicles and first/last sight."""
    per_pair = pickups.groupBy("qr_code", "vehicle_id").agg(
        F.min("time_task_created").alias("_first"), F.max("time_task_created").alias("_last"))
    per_code = per_pair.groupBy("qr_code").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sort_array(F.collect_list("vehicle_id")).alias("vehicle_ids"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))
    return per_code.where(F.col("vehicles") >= 2)


def qr_code_shared_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """QR codes seen on more than one vehicle."""
    return shared_codes(load_clean(spark, data_dir)["pickups"])


def vehicle_code_components(pickups: DataFrame) -> DataFrame:
    """Connected components of the vehicle-code graph, labelled by least vehicle id."""
    edges = materialize(pickups.select("vehicle_id", "qr_code").distinct())
    # Vehicles sort before codes, so the least node of a component is a vehicle.
    nodes = edges.select(F.concat(F.lit("0"), "vehicle_id"), F.concat(F.lit("1"), "qr_code")).toDF("a", "b")
    labels = connected_components(nodes).where("node LIKE '0%'").select(
        F.expr("substring(node, 2)").alias("vehicle_id"), F.expr("substring(component, 2)").alias("label"))
    sizes = (edges.join(labels, "vehicle_id").groupBy("label")
             .agg(F.count_distinct("vehicle_id").alias("group_vehicles"),
                  F.count_distinct("qr_code").alias("group_codes")))
    return labels.join(sizes, "label").select(
        "vehicle_id", F.col("label").alias("group_id"), "group_vehicles", "group_codes")


def qr_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles linked through shared QR codes, transitively."""
    return vehicle_code_components(load_clean(spark, data_dir)["pickups"])


# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.

QR_CODE_HISTORY_SQL = CYCLE_BASE_SQL + """,
marked AS (SELECT *, lag(qr_code) OVER w AS prev_code, row_number() OVER w AS rn
           FROM clean_pickups WINDOW w AS (PARTITION BY vehicle_id ORDER BY time_task_created, task_id)),
runs AS (SELECT vehicle_id, qr_code, time_task_created AS valid_from, task_id FROM marked
         WHERE rn = 1 OR prev_code IS DISTINCT FROM qr_code)
SELECT vehicle_id, CAST(row_number() OVER w AS INTEGER) AS version, qr_code, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM runs WINDOW w AS (PARTITION BY vehicle_id ORDER BY valid_from, task_id)"""

QR_CODE_SHARED_VEHICLES_SQL = CYCLE_BASE_SQL + """
SELECT qr_code, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles,
       list_sort(list_distinct(list(vehicle_id))) AS vehicle_ids,
       min(time_task_created) AS first_seen, max(time_task_created) AS last_seen
FROM clean_pickups GROUP BY qr_code HAVING count(DISTINCT vehicle_id) >= 2"""
