"""Incremental upkeep of the cycles table as new feed files arrive.

Beside the cycles, the newest version of every id is stored, by feed and event
day.  New rows are compared with the stored versions of their ids only.  A row
that is added or replaced can change a vehicle's cycles from the last cycle that
started before it, as a deployment separates what comes before from what comes
after.  So only the affected vehicles' rows from there on are read again, and
only the dates on which cycles differ are written.  Delivered files are never
read a second time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from ..operators.quality import CHECKS_COL, check
from ..session import checkpoint_root, materialize, run_folder, stage, use_utc
from ..sources.feeds import FEEDS, ROW_UID, Feed, typed
from ..sources.sinks import live_partitions, publish_partitions, read_partitions, replace_partitions, write_partitions
from .cycles import CYCLE_COLUMNS, CYCLES_SQL, cycles_from_clean, cycles_from_labelled, labelled_timeline
from .etl import CYCLES_BY_START_DATE_SQL, CYCLES_SCHEMA, raw_feeds, with_date
from .quality import clean_rows, feed_rules, latest_order
from .reports import file_date

DEFAULT_CUTOFF = dt.date(2026, 3, 23)
DATE_COL = "cycle_date"
# Stored rows are partitioned by slice: the feed and the event day, or what else is kept with them.
SLICE = "slice"
VEHICLES, PROGRESS = "vehicles", "progress"
# Repeated ids are marked in a table of this many 64-bit words (a power of two), whatever the number of ids.
ID_WORDS = 1 << 20
_FIELDS = {f.name: f for feed in FEEDS.values() for f in feed.schema.fields}
EVENTS_SCHEMA = StructType([
    *_FIELDS.values(), StructField("event_time", TimestampType()), StructField("batch", LongType()),
    StructField(ROW_UID, StructType([StructField("file", StringType()), StructField("row", LongType())])),
    StructField(SLICE, StringType())])


def delivered_before(cutoff: dt.date) -> Column:
    return file_date() < F.lit(cutoff)


def cycles_for(raw: dict[str, DataFrame]) -> DataFrame:
    """Cycles from all rows of the raw feeds."""
    clean = {name: clean_rows(typed(raw[name], feed, keep_uid=True), feed) for name, feed in FEEDS.items()}
    return cycles_from_labelled(labelled_timeline(clean))


# The newest version of every id.

def stored_events(spark: SparkSession, root: str, wanted: Callable[[str], bool]) -> DataFrame:
    """Stored rows of the slices that ``wanted`` accepts by name; no other file is read."""
    return read_partitions(spark, f"{root}/events", EVENTS_SCHEMA, lambda part: wanted(part.removeprefix(f"{SLICE}=")))


def slices_from(feed: Feed, day: str) -> Callable[[str], bool]:
    """Accepts the feed's slices of ``day`` (YYYY-MM-DD) and later."""
    return lambda name: name.startswith(f"{feed.name} ") and name.removeprefix(f"{feed.name} ") >= day


def mark_repeated(parts: list[DataFrame], id_col: str) -> list[DataFrame]:
    """Add ``repeated`` to the rows of ``parts``: false only if no other row of any part has the same id.

    Ids that occur more than once set a bit of a table of fixed size.  Another id may
    share such a bit, and then also counts as repeated.
    """
    key, bit = F.xxhash64(id_col), "CAST(shiftrightunsigned({}, 58) AS INT)"
    keys = reduce(DataFrame.union, [df.select(key.alias("key")) for df in parts])
    again = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    words = materialize(again.groupBy(F.expr(f"key & {ID_WORDS - 1}").alias("_word")).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit.format('key')}))").alias("_bits")))
    hashed = f"xxhash64({id_col})"
    return [df.join(F.broadcast(words), F.expr(f"{hashed} & {ID_WORDS - 1}") == F.col("_word"), "left")
            .withColumn("repeated", F.expr(f"coalesce(shiftright(_bits, {bit.format(hashed)}) & 1, 0) = 1")).drop("_word", "_bits")
            for df in parts]


def changed_events(spark: SparkSession, root: str, rows: DataFrame, feed: Feed, since: str = "") -> DataFrame:
    """Stored rows that typed new rows replace, and the new rows that take their place or are the first of their id.

    ``stored`` tells the two apart.  Rows without an id never become clean and
    are left out; a copy of a stored row changes nothing.  Stored versions from
    before the day ``since`` are not looked for.  Only rows whose id is repeated are
    moved to be compared; the others are new.
    """
    day = F.coalesce(F.date_format(feed.event_col, "yyyy-MM-dd"), F.lit("none"))
    new = rows.where(F.col(feed.id_col).isNotNull()).select(
        *feed.columns, ROW_UID, F.col(feed.event_col).alias("event_time"),
        F.concat(F.lit(f"{feed.name} "), day).alias(SLICE), F.lit(False).alias("stored"))
    old = stored_events(spark, root, slices_from(feed, since)).withColumn("stored", F.lit(True)).select(new.columns)
    columns = new.columns
    old, new = mark_repeated([old, new], feed.id_col)
    single = new.where("NOT repeated").select(columns)
    old, new = [df.where("repeated").select(columns) for df in (old, new)]
    # One grouping by id finds the winner and the stored rows; no row is joined back.
    fields = [c for c in new.columns if c != feed.id_col]
    order = [c for c in latest_order(feed) if c != feed.id_col]
    rest = [c for c in fields if c not in (*order, "stored", ROW_UID)]
    best = old.unionByName(new).groupBy(feed.id_col).agg(
        F.max(F.struct(*order, "stored", ROW_UID, *rest)).alias("best"),
        F.collect_list(F.when(F.col("stored"), F.struct(*fields))).alias("held"))
    replaced = F.filter("held", lambda row: ~F.col("best.stored") | (row[ROW_UID] != F.col("best")[ROW_UID]))
    added = F.when(~F.col("best.stored"), F.array(F.struct(*[F.col("best")[c].alias(c) for c in fields])))
    changed = F.concat(replaced, F.coalesce(added, F.array().cast(new.select(F.array(F.struct(*fields))).schema[0].dataType)))
    return single.unionByName(best.select(feed.id_col, F.inline(changed)))


def with_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored rows once ``changes`` apply to them."""
    gone = changes.where("stored").select(SLICE, ROW_UID)
    return stored.join(gone, [SLICE, ROW_UID], "left_anti").select(stored.columns).unionByName(
        changes.where("NOT stored").drop("stored"), allowMissingColumns=True)


def store_changes(spark: SparkSession, root: str, changes: DataFrame, others: DataFrame | None = None,
                  other_slices: Iterable[str] = (), written: dict[str, str] | None = None) -> None:
    """Apply changes to the stored rows, together with the content of ``other_slices``, in one step for readers.

    Changes of a first load are ``written`` in their place before and only become visible.
    """
    if written is not None:
        new = {} if others is None else write_partitions(others, f"{root}/events", SLICE)
        publish_partitions(spark, f"{root}/events", written | new, SLICE, other_slices)
        return
    slices = {r[0] for r in changes.select(SLICE).distinct().collect()}
    content = with_changes(stored_events(spark, root, slices.__contains__), changes)
    if others is not None:
        content = content.unionByName(others, allowMissingColumns=True)
    if slices or others is not None:
        replace_partitions(content, f"{root}/events", SLICE, [*slices, *other_slices])


@dataclass
class Repair:
    """What new rows change: the rows themselves, and cycles of the affected vehicles from a point in time on."""

    changes: DataFrame
    scope: DataFrame    # vehicle_id, since
    cycles: DataFrame   # all cycles of these vehicles that start at ``since`` or later
    vehicles: DataFrame   # when each vehicle was first seen
    written: dict[str, str] | None   # in a first load, where the changes are stored

    def split(self, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stored cycles that stay as they are, and those that ``cycles`` replace."""
        marked = stored.join(self.scope, "vehicle_id", "left")
        replaced = F.coalesce(F.col("time_cycle_started") >= F.col("since"), F.lit(False))
        return marked.where(~replaced).select(stored.columns), marked.where(replaced).select(stored.columns)


def repair(spark: SparkSession, root: str, rows: dict[str, DataFrame], cycles: DataFrame, since: str = "") -> Repair:
    """Recompute what the typed new ``rows`` change in ``cycles``; readers see nothing of it yet.

    ``since`` is as in ``changed_events``.
    """
    changes = None
    for name, feed in FEEDS.items():
        part = changed_events(spark, root, rows[name], feed, since)
        changes = part if changes is None else changes.unionByName(part, allowMissingColumns=True)
    first_load, written = not live_partitions(spark, f"{root}/events"), None
    if first_load:   # all rows are new, so they are written once, as they will be stored
        written = write_partitions(changes.drop("stored"), f"{root}/events", SLICE)
        changes = read_partitions(spark, f"{root}/events", EVENTS_SCHEMA, written=written).withColumn("stored", F.lit(False))
    else:
        changes = stage(changes)
    first = (changes.where("vehicle_id IS NOT NULL AND event_time IS NOT NULL").groupBy("vehicle_id")
             .agg(F.min("event_time").alias("event_time")))
    vehicles = stored_events(spark, root, VEHICLES.__eq__).select("vehicle_id", "event_time").unionByName(first)
    vehicles = materialize(vehicles.groupBy("vehicle_id").agg(F.min("event_time").alias("event_time")))
    # The last start of a cycle before the first change; without one, all rows of the vehicle count.
    starts = cycles.select("vehicle_id", F.col("time_cycle_started").alias("since"))
    starts = starts.join(first, "vehicle_id").where("since < event_time").groupBy("vehicle_id").agg(F.max("since").alias("since"))
    scope = materialize(first.select("vehicle_id").join(vehicles, "vehicle_id").join(starts, "vehicle_id", "left").select(
        "vehicle_id", F.coalesce("since", "event_time").alias("since")))
    day = "" if first_load else scope.agg(F.date_format(F.min("since"), "yyyy-MM-dd")).first()[0] or "none"
    clean = {}
    for name, feed in FEEDS.items():
        own = changes.where(F.col(SLICE).startswith(f"{name} "))
        if not first_load:   # otherwise the changes are all rows there are, and each is in scope
            own = with_changes(stored_events(spark, root, slices_from(feed, day)), own).join(scope, "vehicle_id").where("event_time >= since")
        own = check(own.select(*feed.columns), feed_rules(feed)[:-1])
        clean[name] = own.where(F.size(CHECKS_COL) == 0).drop(CHECKS_COL)
    return Repair(changes, scope, stage(cycles_from_clean(clean, stored=first_load)), vehicles, written)


# The cycles table.

def stored_cycles(spark: SparkSession, root: str) -> DataFrame:
    """The cycles table under ``root`` as last committed."""
    schema = StructType([*CYCLES_SCHEMA.fields, StructField(DATE_COL, DateType())])
    return read_partitions(spark, f"{root}/cycles", schema)


def replace_changed(root: str, kept: DataFrame, old: DataFrame, fresh: DataFrame) -> list[dt.date]:
    """Store ``kept`` and ``fresh`` in place of ``kept`` and ``old``; returns the rewritten dates.

    Only dates on which old and fresh rows differ are written, each with its
    complete new content, and all of them appear at once.
    """
    changed = fresh
    if live_partitions(fresh.sparkSession, f"{root}/cycles"):   # otherwise every row is new
        both = old.withColumn("_n", F.lit(-1)).unionByName(fresh.withColumn("_n", F.lit(1)))
        changed = both.groupBy(*fresh.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    dates = sorted(r[0] for r in changed.select(DATE_COL).distinct().collect())
    if dates:
        content = kept.unionByName(fresh).where(F.col(DATE_COL).isin(dates))
        replace_partitions(content, f"{root}/cycles", DATE_COL, dates)
    return dates


def refresh_cycles_table(spark: SparkSession, root: str, raw: dict[str, DataFrame]) -> list[dt.date]:
    """Bring the date-partitioned cycles table under ``root`` up to date with newly delivered rows.

    Returns the rewritten dates.  The first delivery builds the table.  The new
    versions of ids are stored after the cycles, so a run stopped part way is
    finished by loading the same rows again; loading them once more changes nothing.
    """
    use_utc(spark)
    checkpoint_root(spark)
    stored = stored_cycles(spark, root)
    found = repair(spark, root, {n: typed(raw[n], feed, keep_uid=True) for n, feed in FEEDS.items()}, stored)
    kept, old = found.split(stored)
    dates = replace_changed(root, kept, old, with_date(found.cycles, "time_cycle_started", DATE_COL))
    store_changes(spark, root, found.changes, found.vehicles.withColumn(SLICE, F.lit(VEHICLES)), [VEHICLES], found.written)
    return dates


def deliveries(spark: SparkSession, data_dir: str, cutoff: dt.date) -> list[dict[str, DataFrame]]:
    """The feeds in two loads: files dated before ``cutoff``, then the others."""
    raw = raw_feeds(spark, data_dir)
    early = delivered_before(cutoff)
    return [{n: df.where(part) for n, df in raw.items()} for part in (early, ~early)]


def incremental_cycle_refresh(spark: SparkSession, data_dir: str,
                              cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Build the table from files before ``cutoff``, refresh it with the rest, read it back."""
    root = run_folder(spark, "incremental_cycle_refresh")
    for delivery in deliveries(spark, data_dir, cutoff):
        refresh_cycles_table(spark, root, delivery)
    return stored_cycles(spark, root)


def upsert_cycles_table(spark: SparkSession, root: str, source: DataFrame, scope: DataFrame) -> list[dt.date]:
    """Merge ``source`` into the table under ``root`` by deployment id; returns the rewritten dates.

    Source rows replace or add; cycles of vehicles in ``scope`` that the source no
    longer has are deleted, from the vehicle's time ``since`` on.
    """
    checkpoint_root(spark)
    fresh = with_date(source, "time_cycle_started", DATE_COL)
    stored = stored_cycles(spark, root)
    ids = fresh.select("deployment_id").distinct().withColumn("_matched", F.lit(True))
    marked = stored.join(scope, "vehicle_id", "left").join(ids, "deployment_id", "left")
    replaced = F.coalesce(F.col("_matched") | (F.col("time_cycle_started") >= F.col("since")), F.lit(False))
    return replace_changed(root, marked.where(~replaced).select(stored.columns), marked.where(replaced).select(stored.columns), fresh)


def cycles_upsert(spark: SparkSession, data_dir: str,
                  cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Store cycles of files before ``cutoff``, merge in recomputed cycles, read back."""
    root = run_folder(spark, "cycles_upsert")
    early, late = deliveries(spark, data_dir, cutoff)
    refresh_cycles_table(spark, root, early)
    rows = {n: typed(late[n], feed, keep_uid=True) for n, feed in FEEDS.items()}
    found = repair(spark, root, rows, stored_cycles(spark, root))
    upsert_cycles_table(spark, root, found.cycles, found.scope)
    return stored_cycles(spark, root).select(*CYCLE_COLUMNS)


# Reference SQL (DuckDB): an incremental refresh or merge ends equal to a full run.

INCREMENTAL_CYCLE_REFRESH_SQL = CYCLES_BY_START_DATE_SQL
CYCLES_UPSERT_SQL = CYCLES_SQL
