"""Structured Streaming versions of the fleet jobs.

Every job reads its feeds as file streams, keeps its progress in a streaming
checkpoint and lands each micro-batch idempotently (see ``landing``), so a
stop and restart neither loses nor repeats output.

Results that depend on more than one row rest on stored state: the newest
version of every id, by feed and event day (see ``plans.incremental``).  A batch
is compared with it and recomputes only what it changes: days for hourly
metrics, and vehicles from their last unchanged cycle on for cycles.  Rows that
arrived before are never read again.  The state names the last batch it holds
and changes in one step, after the batch's results are stored; a batch that is
run again either starts from the same state or has nothing left to do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.measures import exact_sum
from ..functions.parsing import parse_time
from ..operators.quality import CHECKS_COL, check
from ..plans.activity import LOOKUP_KEYS, activity_feed, requests_with_keys
from ..plans.cycles import CYCLE_COLUMNS, ride_measures
from ..plans.etl import CYCLES_SCHEMA, with_date
from ..plans.incremental import (
    DATE_COL, PROGRESS, SLICE, VEHICLES, changed_events, repair, replace_changed, store_changes, stored_cycles, stored_events,
    with_changes)
from ..plans.quality import check_feed, feed_rules
from ..session import checkpoint_root, materialize, use_utc
from ..sources.feeds import DEPLOYMENTS, FEEDS, PICKUPS, RIDES, ROW_UID, Feed, typed
from ..sources.sinks import commit_run, live_partitions, new_run, read_partitions, replace_partitions
from .landing import land, landed
from .sources import read_events_stream, read_feed_stream, split_feeds

VEHICLE_BUCKETS = 64
BUCKET_COL = "vehicle_bucket"


def _run(stream: DataFrame, root: str, each=None, sink: str | None = None) -> None:
    """Run a stream over everything available now and wait for it to finish."""
    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    if each is not None:
        writer = writer.foreachBatch(each)
    else:
        writer = writer.format("parquet").option("path", sink).outputMode("append")
    writer.trigger(availableNow=True).start().awaitTermination()


# Validation streams.

def quality_stream(spark: SparkSession, feed: Feed, source: str, root: str,
                   max_files: int | None = None) -> DataFrame:
    """Validate a feed as it streams in; returns the settled rejects.

    Each batch is landed and its rows failing any row-level rule are written
    to the quarantine sink at once.  Whether a row is the newest version of
    its id is only settled once its id's rows have all arrived; the settled
    rejects are recomputed over everything landed.
    """
    use_utc(spark)
    stream = read_feed_stream(spark, source, max_files)
    raw_schema = stream.schema
    row_rules = feed_rules(feed)[:-1]

    def each(batch: DataFrame, batch_id: int) -> None:
        land(batch, f"{root}/landed", batch_id)
        found = check(typed(batch, feed), row_rules).where(F.size(CHECKS_COL) > 0)
        land(found, f"{root}/quarantine", batch_id)

    _run(stream, root, each)
    return settle_rejects(spark, feed, root, raw_schema)


def settle_rejects(spark: SparkSession, feed: Feed, root: str, raw_schema: StructType) -> DataFrame:
    """Rejects over every landed row, published under ``root/rejects`` in place of earlier ones."""
    rows = landed(spark, f"{root}/landed", raw_schema)
    rejects = check_feed(typed(rows, feed, keep_uid=True), feed).rejects
    run_id, folder = new_run(f"{root}/rejects")
    rejects.write.parquet(folder)
    commit_run(spark, f"{root}/rejects", run_id)
    return spark.read.schema(rejects.schema).parquet(folder)


def task_quality_stream(spark: SparkSession, sources: dict[str, str], root: str,
                        max_files: int | None = None) -> DataFrame:
    """Validate deployment and pickup tasks as they stream in; one quarantine per feed."""
    out = None
    for feed in (DEPLOYMENTS, PICKUPS):
        rejects = quality_stream(spark, feed, sources[feed.name], f"{root}/{feed.name}", max_files)
        part = rejects.select(F.lit(feed.name).alias("feed"), "task_id", "vehicle_id", CHECKS_COL)
        out = part if out is None else out.unionByName(part)
    return out


def dedup_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Drop re-delivered copies of ride rows; keeps one row per distinct typed row.

    Streaming deduplication keeps the seen rows in checkpointed state, and the
    file sink's log makes the output exactly-once.
    """
    use_utc(spark)
    rows = typed(read_feed_stream(spark, source, max_files), RIDES).dropDuplicates(RIDES.columns)
    _run(rows, root, sink=f"{root}/rows")
    return spark.read.parquet(f"{root}/rows")


# State of the streams below.

def progress(spark: SparkSession, root: str) -> tuple[int, object]:
    """The last batch that the state under ``root`` holds, and the greatest event time up to it."""
    row = stored_events(spark, root, PROGRESS.__eq__).select("batch", "event_time").first()
    return (row[0], row[1]) if row else (-1, None)


def progress_row(spark: SparkSession, batch_id: int, max_time) -> DataFrame:
    return spark.createDataFrame([(batch_id, max_time, PROGRESS)], f"batch long, event_time timestamp, {SLICE} string")


# Hourly ride metrics.

def hourly_ride_metrics_stream(spark: SparkSession, source: str, root: str,
                               max_files: int | None = None) -> DataFrame:
    """Hourly counts, revenue and distance of clean rides, kept current per batch.

    Only days on which a ride is added or replaced are recomputed and rewritten.
    """
    use_utc(spark)
    checkpoint_root(spark)
    stream = read_feed_stream(spark, source, max_files)
    table = f"{root}/hourly"

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= progress(spark, root)[0]:
            return
        changes = materialize(changed_events(spark, root, typed(batch, RIDES, keep_uid=True), RIDES))
        slices = {r[0] for r in changes.select(SLICE).distinct().collect()}
        rides = with_changes(stored_events(spark, root, slices.__contains__), changes)
        clean = check(rides.select(*RIDES.columns), feed_rules(RIDES)[:-1]).where(F.size(CHECKS_COL) == 0)
        agg = (ride_measures(clean)
               .groupBy(F.date_trunc("hour", "time_ride_start").alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("rides"), exact_sum("gross_amount").alias("revenue"),
                    exact_sum("distance").alias("distance"))
               .withColumn("day", F.to_date("hour_start")))
        if slices:
            replace_partitions(agg, table, "day", [name.removeprefix(f"{RIDES.name} ") for name in slices])
        store_changes(spark, root, changes, progress_row(spark, batch_id, None), [PROGRESS])

    _run(stream, root, each)
    return read_partitions(spark, table, "hour_start timestamp, rides bigint, revenue double, distance double")


# Cycle streams over the three feeds.

def vehicle_bucket(col: str = "vehicle_id") -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(VEHICLE_BUCKETS))


def upsert_by_vehicle(spark: SparkSession, path: str, fresh: DataFrame, vehicles: DataFrame) -> None:
    """Replace the rows of ``vehicles`` in the bucketed table at ``path`` with ``fresh``.

    Only the buckets holding those vehicles are read and rewritten.
    """
    vehicles = vehicles.withColumn(BUCKET_COL, vehicle_bucket())
    fresh = fresh.withColumn(BUCKET_COL, vehicle_bucket())
    buckets = [r[0] for r in vehicles.select(BUCKET_COL).distinct().collect()]
    keep = (read_partitions(spark, path, fresh.schema).where(F.col(BUCKET_COL).isin(buckets))
            .join(vehicles.select("vehicle_id"), "vehicle_id", "left_anti").select(fresh.columns))
    if buckets:
        replace_partitions(keep.unionByName(fresh), path, BUCKET_COL, buckets)


def vehicle_states(spark: SparkSession, root: str) -> DataFrame:
    """The serving table of latest cycles kept by a cycle stream under ``root``."""
    return read_partitions(spark, f"{root}/state", "vehicle_id string, deployment_id string, time_cycle_started timestamp, "
                           "total_rides long, total_amount double, is_open boolean")


def cycle_updates(spark: SparkSession, root: str) -> DataFrame:
    """Open cycles as each batch of a cycle stream under ``root`` left them."""
    return landed(spark, f"{root}/updates", StructType.fromDDL(
        "update_batch long, vehicle_id string, deployment_id string, time_cycle_started timestamp, rides_so_far long, "
        "revenue_so_far double, distance_so_far double"))


def latest_per_vehicle(cycles: DataFrame) -> DataFrame:
    from ..plans.activity import latest_cycles
    return latest_cycles(cycles, ["vehicle_id"]).select(
        "vehicle_id", "deployment_id", "time_cycle_started", "total_rides", "total_amount",
        F.col("time_cycle_ended").isNull().alias("is_open"))


def cycle_stream(spark: SparkSession, sources: dict[str, str], root: str,
                 lateness_seconds: int | None = None, max_files: int | None = None,
                 outputs: Iterable[str] = ("closed", "state", "updates")) -> None:
    """Maintain cycles as the three feeds stream in; ``stored_cycles`` reads them.

    Per batch, rows more than ``lateness_seconds`` behind the greatest event
    time admitted before are set aside in ``late``.  The others update the state,
    and the cycles that they change replace the old ones.  Then, as asked:
    ``closed`` emits closed cycles whose end the lateness bound has passed, once
    each; ``state`` upserts each affected vehicle's latest cycle into the serving
    table; ``updates`` appends the affected vehicles' open cycles with their rides
    and revenue so far.

    With a lateness bound, versions of an id from days before the bound are
    final: a correction that comes later counts as a row of its own.
    """
    use_utc(spark)
    checkpoint_root(spark)
    outputs = set(outputs)
    stream = read_events_stream(spark, sources, max_files)
    raw_cols = {name: spark.read.parquet(sources[name]).columns + [ROW_UID] for name in FEEDS}

    def mark(seen) -> Column:
        return F.lit(seen) - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")

    def each(batch: DataFrame, batch_id: int) -> None:
        done, seen = progress(spark, root)
        if batch_id <= done:
            return
        bounded = lateness_seconds is not None and seen is not None
        rows, newest = {}, None
        for name, raw in split_feeds(batch, raw_cols).items():
            feed = FEEDS[name]
            late = F.coalesce(parse_time(feed.event_col) < mark(seen), F.lit(False)) if bounded else F.lit(False)
            if bounded:
                land(raw.where(late), f"{root}/late/{name}", batch_id)
            rows[name] = typed(raw.where(~late), feed, keep_uid=True)
            times = rows[name].select(F.col(feed.event_col).alias("event_time"))
            newest = times if newest is None else newest.unionByName(times)
        now = max((t for t in (seen, newest.agg(F.max("event_time")).first()[0]) if t is not None), default=None)

        stored = stored_cycles(spark, root)
        since = spark.range(1).select(F.date_format(mark(seen), "yyyy-MM-dd")).first()[0] if bounded else ""
        found = repair(spark, root, rows, stored, since)
        kept, old = found.split(stored)
        replace_changed(root, kept, old, with_date(found.cycles, "time_cycle_started", DATE_COL))
        if "state" in outputs:
            own = stored_cycles(spark, root).join(found.scope.select("vehicle_id"), "vehicle_id", "left_semi")
            upsert_by_vehicle(spark, f"{root}/state", latest_per_vehicle(own), found.scope.select("vehicle_id"))
        if "updates" in outputs:
            land(found.cycles.where(F.col("time_cycle_ended").isNull()).select(
                F.lit(batch_id).cast("long").alias("update_batch"), "vehicle_id", "deployment_id",
                "time_cycle_started", F.col("total_rides").alias("rides_so_far"),
                F.col("total_amount").alias("revenue_so_far"),
                F.col("total_distance").alias("distance_so_far")), f"{root}/updates", batch_id)
        if "closed" in outputs and lateness_seconds is not None and now is not None:
            emit_closed(spark, root, batch_id, F.col("time_cycle_ended") < mark(now))
        others = found.vehicles.withColumn(SLICE, F.lit(VEHICLES)).unionByName(
            progress_row(spark, batch_id, now), allowMissingColumns=True)
        store_changes(spark, root, found.changes, others, [VEHICLES, PROGRESS], found.written)

    _run(stream, root, each)


def emit_closed(spark: SparkSession, root: str, batch_id: int, final: Column) -> None:
    """Emit closed cycles that are final and not yet emitted, as batch ``batch_id``."""
    done = emitted(spark, root, upto=batch_id - 1).select("deployment_id")
    fresh = (stored_cycles(spark, root).where(F.col("time_cycle_ended").isNotNull() & final)
             .join(done, "deployment_id", "left_anti").select(*CYCLE_COLUMNS))
    land(fresh, f"{root}/closed", batch_id)


def emitted(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    return landed(spark, f"{root}/closed", CYCLES_SCHEMA, upto=upto)


def closed_cycles_stream(spark: SparkSession, sources: dict[str, str], root: str,
                         lateness_seconds: int | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Emit each cycle once it is closed; a final pass emits the rest at end of input."""
    cycle_stream(spark, sources, root, lateness_seconds, max_files, outputs=("closed",))
    if not live_partitions(spark, f"{root}/cycles"):
        return emitted(spark, root)
    # End of input: no admitted row can still arrive, so every closed cycle is final.
    emit_closed(spark, root, 1 << 40, F.lit(True))
    return emitted(spark, root)


# Lookups.

def lookup_feeds(cycles: DataFrame, cycle_rides: DataFrame) -> DataFrame:
    """Feed items for every key a request can give: vehicle, QR code, or both."""
    coded = cycles.where(F.col("qr_code").isNotNull())
    matching = (cycles.select(F.lit("vehicle").alias("key_kind"), F.col("vehicle_id").alias("k_vehicle"),
                              F.lit("").alias("k_qr"), *cycles.columns)
                .unionByName(coded.select(F.lit("qrcode").alias("key_kind"), F.lit("").alias("k_vehicle"),
                                          F.col("qr_code").alias("k_qr"), *cycles.columns))
                .unionByName(coded.select(F.lit("both").alias("key_kind"),
                                          F.col("vehicle_id").alias("k_vehicle"),
                                          F.col("qr_code").alias("k_qr"), *cycles.columns)))
    return activity_feed(matching, cycle_rides, LOOKUP_KEYS)


def lookup_stream(spark: SparkSession, source: str, cycles: DataFrame, cycle_rides: DataFrame,
                  root: str, max_files: int | None = None) -> DataFrame:
    """Answer lookup requests as they stream in against fixed published tables.

    Each request id is answered once: streaming deduplication keeps the ids
    already seen in checkpointed state.  The feeds of all keys are computed
    once and joined to the stream as a static table.
    """
    use_utc(spark)
    checkpoint_root(spark)
    feeds = lookup_feeds(cycles, cycle_rides).checkpoint()
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    from .sources import stream_path
    requests = requests_with_keys(reader.parquet(stream_path(spark, source)))
    answers = requests.join(feeds, LOOKUP_KEYS).select(
        "request_id", "position", "item_kind", "ride_id", "deployment_id", "time_ride_started",
        "time_cycle_started")
    _run(answers, root, sink=f"{root}/answers")
    return spark.read.parquet(f"{root}/answers")
