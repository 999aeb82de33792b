"""The QR code history as it was known after each load of pickups files.

Beside the time in which a code was valid, each period has the loads for which
it was on record.  A late pickup can change periods long past; the former ones
are then ended, not overwritten, so what was reported at any time can still be
looked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import CHECKS_COL, check
from ..session import checkpoint_root, materialize, run_folder, use_utc
from ..sources.feeds import PICKUPS, feed_path, read_raw, typed
from ..sources.sinks import read_partitions, replace_partitions
from .incremental import SLICE, changed_events, slices_from, store_changes, stored_events, with_changes
from .qr_codes import code_history
from .quality import FEEDS_SQL, feed_rules
from .reports import file_date

PERIOD = ["vehicle_id", "qr_code", "valid_from", "valid_to"]
# Periods still on record share one partition; those that a load ended have that load's.
ENDED, OPEN = "ended", "open"
SCHEMA = f"vehicle_id string, qr_code string, valid_from timestamp, valid_to timestamp, recorded_from date, {ENDED} string"


def recorded_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period ever on record: from which load on, and up to which (NULL if it still is)."""
    return read_partitions(spark, f"{root}/history", SCHEMA).select(
        *PERIOD, "recorded_from", F.when(F.col(ENDED) != OPEN, F.col(ENDED)).cast("date").alias("recorded_to"))


def load_pickups(spark: SparkSession, root: str, rows: DataFrame, load: dt.date) -> None:
    """Merge the raw pickups rows of one load into the history under ``root``.

    Only vehicles with a new or replaced pickup are looked at.  The history is
    stored before the pickups it rests on: a load stopped in between is finished by
    loading the same rows again, and loading them once more changes nothing.
    Periods that end as they begin are left out.
    """
    use_utc(spark)
    checkpoint_root(spark)
    changes = materialize(changed_events(spark, root, typed(rows, PICKUPS, keep_uid=True), PICKUPS))
    vehicles = changes.where("vehicle_id IS NOT NULL").select("vehicle_id").distinct()
    known = with_changes(stored_events(spark, root, slices_from(PICKUPS, "")), changes).join(vehicles, "vehicle_id", "left_semi")
    clean = check(known.select(*PICKUPS.columns), feed_rules(PICKUPS)[:-1]).where(F.size(CHECKS_COL) == 0)
    now = materialize(code_history(clean).where("valid_to IS NULL OR valid_to > valid_from").select(*PERIOD))

    ended_now = str(load)
    stored = read_partitions(spark, f"{root}/history", SCHEMA, {f"{ENDED}={v}" for v in (OPEN, ended_now)}.__contains__)
    on_record = stored.where(F.col(ENDED) == OPEN)

    def without(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b, [a[c].eqNullSafe(b[c]) for c in PERIOD], "left_anti")

    gone = materialize(without(on_record.join(vehicles, "vehicle_id", "left_semi").select(stored.columns), now))
    fresh = materialize(without(now, on_record))
    if not (gone.isEmpty() and fresh.isEmpty()):
        content = (without(on_record, gone).unionByName(stored.where(F.col(ENDED) != OPEN))
                   .unionByName(gone.withColumn(ENDED, F.lit(ended_now)))
                   .unionByName(fresh.withColumns({"recorded_from": F.lit(load), ENDED: F.lit(OPEN)})))
        replace_partitions(content, f"{root}/history", ENDED, [OPEN])
    store_changes(spark, root, changes)


def load_by_week(spark: SparkSession, root: str, pickups: DataFrame) -> None:
    """Load all pickups files as weekly loads, oldest first; each is named by the Monday of its week."""
    monday = F.trunc(file_date(), "week").cast("date")
    for load in sorted(r[0] for r in pickups.select(monday).distinct().collect() if r[0]):
        load_pickups(spark, root, pickups.where(monday == F.lit(load)), load)


def qr_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The QR code history built load by load."""
    root = run_folder(spark, "qr_history")
    load_by_week(spark, root, read_raw(spark, feed_path(data_dir, PICKUPS.name)))
    return recorded_periods(spark, root)


# Reference SQL (DuckDB): the history of every load from all files up to it.  Ids carry
# their load in front, so that the loads are checked and ordered apart.
QR_HISTORY_LOAD_SQL = f"""
WITH weeks AS (SELECT *, CAST(date_trunc('week', strptime(regexp_extract(source_file, '([0-9]{{8}})', 1), '%Y%m%d')) AS DATE) AS week
               FROM pickups),
loads AS (SELECT week AS load, row_number() OVER (ORDER BY week) AS number, lead(week) OVER (ORDER BY week) AS next_load
          FROM (SELECT DISTINCT week FROM weeks)),
pickups AS (SELECT load || ' ' || task_id AS task_id, load || ' ' || vehicle_id AS vehicle_id, qr_code, time_task_created,
                   time_task_resolved FROM weeks JOIN loads ON week <= load),
{FEEDS_SQL},
marked AS (SELECT *, lag(qr_code) OVER (PARTITION BY vehicle_id ORDER BY time_task_created, task_id) AS before FROM clean_pickups),
runs AS (SELECT *, lead(time_task_created) OVER (PARTITION BY vehicle_id ORDER BY time_task_created, task_id) AS valid_to
         FROM marked WHERE before IS DISTINCT FROM qr_code),
known AS (SELECT substr(vehicle_id, 12) AS vehicle_id, qr_code, time_task_created AS valid_from, valid_to, loads.*
          FROM runs JOIN loads ON load = CAST(left(vehicle_id, 10) AS DATE) WHERE valid_to IS DISTINCT FROM time_task_created),
spans AS (SELECT *, number - row_number() OVER (PARTITION BY vehicle_id, qr_code, valid_from, valid_to ORDER BY number) AS span
          FROM known)
SELECT vehicle_id, qr_code, valid_from, valid_to, min(load) AS recorded_from, last(next_load ORDER BY number) AS recorded_to
FROM spans GROUP BY vehicle_id, qr_code, valid_from, valid_to, span"""
