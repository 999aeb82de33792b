"""Recent-activity lookups, answered for every key or every request in one job.

For a key (a vehicle, a QR code, or both), the matching cycles are ranked by
start time, newest first.  With n the ride count of the latest matching cycle,
the feed is that cycle's 5 newest rides when n >= 5; otherwise its n rides
followed by the newest 5 - n matching cycles, starting with the latest cycle
itself.  Rides order by start time then ride id, cycles by start time then
deployment id, both descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.topk import top_k_per_key
from ..session import run_folder, stage, use_utc
from ..sources.feeds import feed_path
from ..sources.sinks import TIMESTAMP_FORMAT, commit_run, latest_run, new_run
from .cycles import (
    CYCLE_BASE_SQL, cycle_rides_from_labelled, cycles_from_labelled, labelled_timeline, stored_timeline)
from .quality import load_clean

FEED_SIZE = 5


def cycle_order():
    """Newest cycle first: start time, then deployment id, descending."""
    return [F.col("time_cycle_started").desc(), F.col("deployment_id").desc()]


def ride_order():
    """Newest ride first: start time, then ride id, descending."""
    return [F.col("time_ride_started").desc(), F.col("ride_id").desc()]



RIDE_ITEM_FIELDS = ["ride_id", "time_ride_started", "distance", "gross_amount",
                    "start_latitude", "end_latitude", "start_longitude", "end_longitude"]
CYCLE_ITEM_FIELDS = ["deployment_id", "time_deployment_created", "time_cycle_started",
                     "total_distance", "total_amount"]
ITEM_COLUMNS = ["position", "item_kind", "ride_id", "deployment_id", "time_ride_started",
                "time_deployment_created", "time_cycle_started", "distance", "gross_amount",
                "start_latitude", "end_latitude", "start_longitude", "end_longitude",
                "total_distance", "total_amount"]


def latest_cycles(cycles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest cycle per key: greatest start time, ties to the greater deployment id."""
    return top_k_per_key(cycles, keys, cycle_order(), 1, "_rank").drop("_rank")


def activity_feed(matching: DataFrame, cycle_rides: DataFrame, keys: Sequence[str],
                  k: int = FEED_SIZE) -> DataFrame:
    """Feed items per key, from ``matching`` rows (key columns plus cycle columns).

    Only the k newest cycles per key and the k newest rides per cycle are ever
    kept, and both cuts are per-key limits that Spark applies before shuffling.
    """
    keys = list(keys)
    ranked = top_k_per_key(matching, keys, cycle_order(), k, "_cycle_rank")
    latest = (ranked.where(F.col("_cycle_rank") == 1)
              .select(*keys, "deployment_id", F.col("total_rides").alias("_n")))
    of_latest = cycle_rides.join(latest.select("deployment_id").distinct(), "deployment_id", "left_semi")
    rides = top_k_per_key(of_latest.select("deployment_id", *RIDE_ITEM_FIELDS),
                          ["deployment_id"], ride_order(), k, "_ride_rank")
    ride_items = latest.join(rides, "deployment_id").select(
        *keys, F.col("_ride_rank").alias("position"), F.lit("ride").alias("item_kind"),
        *RIDE_ITEM_FIELDS)
    cycle_items = (ranked.join(latest.select(*keys, "_n"), keys)
                   .where(F.col("_cycle_rank") <= k - F.col("_n"))
                   .select(*keys, (F.col("_n") + F.col("_cycle_rank")).alias("position"),
                           F.lit("cycle").alias("item_kind"), *CYCLE_ITEM_FIELDS))
    items = ride_items.unionByName(cycle_items, allowMissingColumns=True)
    return items.select(*keys, F.col("position").cast("int").alias("position"),
                        *ITEM_COLUMNS[1:])


def feed_by_vehicle(cycles: DataFrame, cycle_rides: DataFrame) -> DataFrame:
    """The activity feed of every vehicle."""
    return activity_feed(cycles, cycle_rides, ["vehicle_id"])


def feed_by_qr_code(cycles: DataFrame, cycle_rides: DataFrame) -> DataFrame:
    """The activity feed of every QR code; only closed cycles carry a code."""
    return activity_feed(cycles.where(F.col("qr_code").isNotNull()), cycle_rides, ["qr_code"])


def requests_with_keys(lookups: DataFrame) -> DataFrame:
    """One row per request id, with its keys read and its kind of key.

    Empty text counts as absent; otherwise values are used exactly as typed.
    ``k_vehicle`` and ``k_qr`` hold '' for an absent key, which no real key
    can equal, so keys join without NULL handling.
    """
    reqs = lookups.dropDuplicates(["request_id"])
    v = F.when(F.col("vehicle") != "", F.col("vehicle"))
    q = F.when(F.col("qrcode") != "", F.col("qrcode"))
    kind = (F.when(v.isNotNull() & q.isNotNull(), "both").when(v.isNotNull(), "vehicle")
            .when(q.isNotNull(), "qrcode").otherwise("none"))
    return reqs.withColumns({"key_kind": kind, "k_vehicle": F.coalesce(v, F.lit("")),
                             "k_qr": F.coalesce(q, F.lit(""))})


LOOKUP_KEYS = ["key_kind", "k_vehicle", "k_qr"]


def lookup_matches(requests: DataFrame, cycles: DataFrame) -> DataFrame:
    """Cycles matching each distinct requested key, by key kind."""
    wanted = requests.where(F.col("key_kind") != "none").select(*LOOKUP_KEYS).distinct()
    by_vehicle = cycles.join(
        wanted.where(F.col("key_kind") == "vehicle"),
        F.col("vehicle_id") == F.col("k_vehicle"))
    by_code = cycles.join(
        wanted.where(F.col("key_kind") == "qrcode"), F.col("qr_code") == F.col("k_qr"))
    by_both = cycles.join(
        wanted.where(F.col("key_kind") == "both"),
        (F.col("vehicle_id") == F.col("k_vehicle")) & (F.col("qr_code") == F.col("k_qr")))
    return by_vehicle.unionByName(by_code).unionByName(by_both)


def answer_lookups(lookups: DataFrame, cycles: DataFrame, cycle_rides: DataFrame) -> DataFrame:
    """Feed items for every request: (request_id, position, item columns)."""
    requests = requests_with_keys(lookups)
    feeds = activity_feed(lookup_matches(requests, cycles), cycle_rides, LOOKUP_KEYS)
    return (requests.select("request_id", *LOOKUP_KEYS).join(feeds, LOOKUP_KEYS)
            .select("request_id", *ITEM_COLUMNS))


def unanswered_lookups(lookups: DataFrame, cycles: DataFrame) -> DataFrame:
    """Requests that get no feed: 'no key' if none was given, else 'not found'."""
    requests = requests_with_keys(lookups)
    matched = lookup_matches(requests, cycles).select(*LOOKUP_KEYS).distinct()
    missing = requests.join(matched, LOOKUP_KEYS, "left_anti")
    reason = F.when(F.col("key_kind") == "none", "no key").otherwise("not found")
    return missing.select("request_id", "vehicle", "qrcode", reason.alias("reason"))


def feed_json(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One JSON array per key, items in position order, NULLs written as null."""
    opts = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}
    item = F.when(F.col("item_kind") == "ride",
                  F.to_json(F.struct(*RIDE_ITEM_FIELDS), opts)).otherwise(
        F.to_json(F.struct(*CYCLE_ITEM_FIELDS), opts))
    grouped = items.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("position", item.alias("json")))).alias("_items"))
    return grouped.select(
        *keys, F.concat(F.lit("["), F.array_join(F.col("_items.json"), ","), F.lit("]"))
        .alias("response"), F.size("_items").alias("items"))


def lookup_responses(lookups: DataFrame, cycles: DataFrame, cycle_rides: DataFrame) -> DataFrame:
    """One JSON response per answered request (at most five items each)."""
    requests = requests_with_keys(lookups)
    feeds = activity_feed(lookup_matches(requests, cycles), cycle_rides, LOOKUP_KEYS)
    per_key = feed_json(feeds, LOOKUP_KEYS)
    return (requests.select("request_id", *LOOKUP_KEYS).join(per_key, LOOKUP_KEYS)
            .select("request_id", "response", "items"))


# Queries over a data folder holding the raw feed tables and the lookup log.

def _cycle_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cycles, and what feeds show of their rides, each computed once for jobs that read them repeatedly."""
    lab = stored_timeline(load_clean(spark, data_dir), stored=True, kept_without=["pickup_id", "cycle_qr_code", "time_ride_ended"])
    return stage(cycles_from_labelled(lab)), cycle_rides_from_labelled(lab, ["deployment_id", *RIDE_ITEM_FIELDS])


def _cycles_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles for jobs that read them a single time."""
    return cycles_from_labelled(labelled_timeline(load_clean(spark, data_dir), stored=True))


def activity_for(cycles: DataFrame, cycle_rides: DataFrame, vehicle: str | None = None,
                 qrcode: str | None = None) -> DataFrame:
    """The activity feed of one vehicle, one QR code, or the cycles that match both.

    Empty text counts as absent; without any key a ValueError is raised.  Keys
    match exactly, and filter the tables before anything is ranked.
    """
    keys = {"vehicle_id": vehicle, "qr_code": qrcode}
    keys = {name: value for name, value in keys.items() if value}
    if not keys:
        raise ValueError("give a vehicle, a QR code, or both")
    for name, value in keys.items():
        cycles = cycles.where(F.col(name) == F.lit(value))
    return activity_feed(cycles.withColumn("_key", F.lit(1)), cycle_rides, ["_key"]).select(*ITEM_COLUMNS)


# Tables for lookups of single keys: sorted by the key and with a Bloom filter on it, so that
# Parquet skips nearly all row groups and pages.  Cycles are stored twice, once for either key.
LOOKUP_TABLES = {"by_vehicle": ["vehicle_id", "time_cycle_started"], "by_code": ["qr_code", "time_cycle_started"],
                 "rides": ["deployment_id", "time_ride_started"]}


def store_for_lookup(cycles: DataFrame, cycle_rides: DataFrame, root: str) -> None:
    """Publish cycles and rides under ``root`` for ``look_up``, in place of earlier ones."""
    spark = cycles.sparkSession
    run_id, folder = new_run(root)
    for name, order in LOOKUP_TABLES.items():
        rows = cycle_rides if name == "rides" else cycles.where(F.col(order[0]).isNotNull())
        (rows.repartitionByRange(*order).sortWithinPartitions(*order).write.option("compression", "zstd")
         .option(f"parquet.bloom.filter.enabled#{order[0]}", True).parquet(f"{folder}/{name}"))
    commit_run(spark, root, run_id)


def look_up(spark: SparkSession, root: str, vehicle: str | None = None, qrcode: str | None = None) -> DataFrame:
    """The answer of ``activity_for`` from the stored tables, reading little more than the rows of the key."""
    folder = latest_run(spark, root)
    cycles = spark.read.parquet(f"{folder}/{'by_vehicle' if vehicle else 'by_code'}")
    for name, value in (("vehicle_id", vehicle), ("qr_code", qrcode)):
        cycles = cycles.where(F.col(name) == F.lit(value)) if value else cycles
    newest = cycles.orderBy(*cycle_order()).select("deployment_id").first() if vehicle or qrcode else None
    rides = spark.read.parquet(f"{folder}/rides").where(F.col("deployment_id") == F.lit(newest[0] if newest else None))
    return activity_for(cycles, rides, vehicle, qrcode)


def activity_lookup(spark: SparkSession, data_dir: str, vehicle: str | None = None, qrcode: str | None = None) -> DataFrame:
    """The activity feed of one caller, by vehicle, QR code or both; by default of the first vehicle by id.

    Empty text counts as absent; giving only empty text is an error.
    """
    cyc, rides = _cycle_tables(spark, data_dir)
    root = run_folder(spark, "activity_lookup")
    store_for_lookup(cyc, rides, root)
    if vehicle is None and qrcode is None:
        vehicle = spark.read.parquet(f"{latest_run(spark, root)}/by_vehicle").where("vehicle_id != ''").agg(
            F.min("vehicle_id")).first()[0] or "none"
    return look_up(spark, root, vehicle, qrcode)


def _lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(feed_path(data_dir, "lookups"))


def latest_cycle_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest cycle and its ride count."""
    cyc = _cycles_once(spark, data_dir)
    return latest_cycles(cyc, ["vehicle_id"]).select(
        "vehicle_id", "deployment_id", "time_cycle_started", "total_rides")


def latest_cycle_by_qr_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each QR code, the latest cycle closed under it, on any vehicle."""
    cyc = _cycles_once(spark, data_dir)
    return latest_cycles(cyc.where(F.col("qr_code").isNotNull()), ["qr_code"]).select(
        "qr_code", "vehicle_id", "deployment_id", "time_cycle_started", "total_rides")


def latest_cycle_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest rides of each vehicle's latest cycle."""
    cyc, rides = _cycle_tables(spark, data_dir)
    latest = latest_cycles(cyc, ["vehicle_id"]).select("vehicle_id", "deployment_id")
    of_latest = rides.drop("vehicle_id").join(latest.select("deployment_id"), "deployment_id", "left_semi")
    top = top_k_per_key(of_latest, ["deployment_id"], ride_order(), FEED_SIZE)
    return latest.join(top, "deployment_id").select(
        "vehicle_id", F.col("rank").cast("int").alias("rank"), "ride_id", "time_ride_started",
        "distance", "gross_amount")


def recent_cycles_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest cycles of each vehicle."""
    cyc = _cycles_once(spark, data_dir)
    return top_k_per_key(cyc, ["vehicle_id"], cycle_order(), FEED_SIZE).select(
        "vehicle_id", F.col("rank").cast("int").alias("rank"), "deployment_id",
        "time_deployment_created", "time_cycle_started", "total_distance", "total_amount")


def activity_feed_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent-activity feed of every vehicle."""
    cyc, rides = _cycle_tables(spark, data_dir)
    return feed_by_vehicle(cyc, rides)


def activity_feed_by_qr_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent-activity feed of every QR code, across vehicles."""
    cyc, rides = _cycle_tables(spark, data_dir)
    return feed_by_qr_code(cyc, rides)


def lookup_activity_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged lookup request answered with its feed."""
    cyc, rides = _cycle_tables(spark, data_dir)
    return answer_lookups(_lookups(spark, data_dir), cyc, rides)


def lookup_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests that get no feed, with the reason."""
    cyc, _ = _cycle_tables(spark, data_dir)
    return unanswered_lookups(_lookups(spark, data_dir), cyc)


def write_lookup_responses(responses: DataFrame, unanswered: DataFrame, path: str) -> None:
    """Write responses and unanswered requests as JSON Lines under the new folder ``path``."""
    responses.write.json(f"{path}/responses")
    unanswered.write.json(f"{path}/not_found")


def lookup_responses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch lookup service: one JSON response per answered request, written and read back."""
    cyc, rides = _cycle_tables(spark, data_dir)
    lookups = _lookups(spark, data_dir)
    out = run_folder(spark, "lookup_responses")
    write_lookup_responses(lookup_responses(lookups, cyc, rides),
                           unanswered_lookups(lookups, cyc), out)
    return spark.read.schema("request_id BIGINT, response STRING, items INT").json(
        f"{out}/responses")


def ride_bands(latest: DataFrame) -> DataFrame:
    """Vehicles whose latest cycle has 0, 1-4 or 5+ rides; all three bands listed."""
    n = F.col("total_rides")
    wide = latest.agg(F.count_if(n == 0).alias("b0"), F.count_if(n.between(1, 4)).alias("b1"),
                      F.count_if(n >= 5).alias("b5"))
    return wide.select(F.inline(F.array(
        F.struct(F.lit("0").alias("band"), F.col("b0").alias("vehicles")),
        F.struct(F.lit("1-4").alias("band"), F.col("b1").alias("vehicles")),
        F.struct(F.lit("5+").alias("band"), F.col("b5").alias("vehicles")))))


def latest_cycle_ride_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles' latest cycle has no rides, one to four, or five or more."""
    cyc, _ = _cycle_tables(spark, data_dir)
    return ride_bands(latest_cycles(cyc, ["vehicle_id"]))


def key_profile(lookups: DataFrame, cycles: DataFrame, cycle_rides: DataFrame) -> DataFrame:
    """Requests and items returned per kind of key and outcome."""
    requests = requests_with_keys(lookups)
    feeds = activity_feed(lookup_matches(requests, cycles), cycle_rides, LOOKUP_KEYS)
    sizes = feeds.groupBy(*LOOKUP_KEYS).agg(F.count(F.lit(1)).alias("_items"))
    joined = requests.join(sizes, LOOKUP_KEYS, "left")
    outcome = (F.when(F.col("key_kind") == "none", "no key")
               .when(F.col("_items").isNotNull(), "answered").otherwise("not found"))
    return (joined.groupBy("key_kind", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items")))


def lookup_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of lookup requests by kind of key given and outcome."""
    cyc, rides = _cycle_tables(spark, data_dir)
    return key_profile(_lookups(spark, data_dir), cyc, rides)


def heavy_hitters(values: DataFrame, col: str, share: float) -> DataFrame:
    """Values whose count is at least ``share`` of all rows, with their counts.

    Counts are exact and pre-aggregated on the map side, so a value that holds
    a large share of the rows costs no more than any other.  The total is a
    scalar subquery rather than a join.
    """
    total = values.agg(F.count(F.lit(1))).scalar()
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("requests"))
    return counts.where(F.col("requests") >= F.lit(share) * total)


def approx_top_requested_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles requested most often: at least 0.75% of requests that name a vehicle."""
    reqs = _lookups(spark, data_dir).dropDuplicates(["request_id"])
    named = reqs.where(F.col("vehicle") != "").select("vehicle")
    return heavy_hitters(named, "vehicle", 0.0075)


# Reference SQL (DuckDB) over the raw tables, used to test the jobs above.  Its
# lookups match each request against cycles directly, per request id.




def _sql_feed(matching: str, key: str) -> str:
    """CTEs ranking ``matching`` (columns: key, cycle columns) into feed items."""
    return f"""
ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY time_cycle_started DESC,
           deployment_id DESC) AS cr FROM ({matching})),
latest AS (SELECT {key}, deployment_id, total_rides AS n FROM ranked WHERE cr = 1),
ride_items AS (
  SELECT l.{key}, CAST(row_number() OVER (PARTITION BY l.{key} ORDER BY r.time_ride_started DESC,
         r.ride_id DESC) AS INTEGER) AS position, 'ride' AS item_kind, r.ride_id,
         NULL::VARCHAR AS deployment_id, r.time_ride_started, NULL::TIMESTAMP AS time_deployment_created,
         NULL::TIMESTAMP AS time_cycle_started, r.distance, r.gross_amount, r.start_latitude,
         r.end_latitude, r.start_longitude, r.end_longitude, NULL::DOUBLE AS total_distance,
         NULL::DOUBLE AS total_amount
  FROM latest l JOIN cycle_rides r ON r.deployment_id = l.deployment_id QUALIFY position <= 5),
cycle_items AS (
  SELECT c.{key}, CAST(l.n + c.cr AS INTEGER) AS position, 'cycle' AS item_kind, NULL::VARCHAR,
         c.deployment_id, NULL::TIMESTAMP, c.time_deployment_created, c.time_cycle_started,
         NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
         c.total_distance, c.total_amount
  FROM ranked c JOIN latest l ON l.{key} = c.{key} WHERE c.cr <= 5 - l.n),
items AS (SELECT * FROM ride_items UNION ALL SELECT * FROM cycle_items)"""


LATEST_CYCLE_BY_VEHICLE_SQL = CYCLE_BASE_SQL + """
SELECT vehicle_id, deployment_id, time_cycle_started, total_rides FROM cycles
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY time_cycle_started DESC, deployment_id DESC) = 1"""

LATEST_CYCLE_BY_QR_CODE_SQL = CYCLE_BASE_SQL + """
SELECT qr_code, vehicle_id, deployment_id, time_cycle_started, total_rides FROM cycles
WHERE qr_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY qr_code ORDER BY time_cycle_started DESC, deployment_id DESC) = 1"""

LATEST_CYCLE_RIDES_SQL = CYCLE_BASE_SQL + """,
latest AS (SELECT vehicle_id, deployment_id FROM cycles QUALIFY row_number() OVER
           (PARTITION BY vehicle_id ORDER BY time_cycle_started DESC, deployment_id DESC) = 1)
SELECT l.vehicle_id, CAST(row_number() OVER (PARTITION BY l.vehicle_id ORDER BY r.time_ride_started DESC,
       r.ride_id DESC) AS INTEGER) AS rank, r.ride_id, r.time_ride_started, r.distance, r.gross_amount
FROM latest l JOIN cycle_rides r USING (deployment_id) QUALIFY rank <= 5"""

RECENT_CYCLES_BY_VEHICLE_SQL = CYCLE_BASE_SQL + """
SELECT vehicle_id, CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY time_cycle_started DESC,
       deployment_id DESC) AS INTEGER) AS rank, deployment_id, time_deployment_created,
       time_cycle_started, total_distance, total_amount
FROM cycles QUALIFY rank <= 5"""

ACTIVITY_FEED_BY_VEHICLE_SQL = (CYCLE_BASE_SQL + ","
                                + _sql_feed("SELECT vehicle_id AS k, * FROM cycles", "k")
                                + " SELECT * RENAME (k AS vehicle_id) FROM items")

ACTIVITY_FEED_BY_QR_CODE_SQL = (CYCLE_BASE_SQL + ","
                                + _sql_feed("SELECT qr_code AS k, * FROM cycles "
                                            "WHERE qr_code IS NOT NULL", "k")
                                + " SELECT * RENAME (k AS qr_code) FROM items")

_REQUESTS_SQL = """,
requests AS (SELECT request_id, vehicle, qrcode, NULLIF(vehicle, '') AS v, NULLIF(qrcode, '') AS q
             FROM lookups QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1),
request_cycles AS (
  SELECT r.request_id AS k, c.* FROM requests r JOIN cycles c
  ON (r.v IS NOT NULL OR r.q IS NOT NULL) AND (r.v IS NULL OR c.vehicle_id = r.v)
     AND (r.q IS NULL OR c.qr_code = r.q)),"""

LOOKUP_ACTIVITY_FEEDS_SQL = (CYCLE_BASE_SQL + _REQUESTS_SQL
                             + _sql_feed("SELECT * FROM request_cycles", "k")
                             + " SELECT * RENAME (k AS request_id) FROM items")

LOOKUP_NOT_FOUND_SQL = CYCLE_BASE_SQL + _REQUESTS_SQL + """
dummy AS (SELECT 1)
SELECT request_id, vehicle, qrcode,
       CASE WHEN v IS NULL AND q IS NULL THEN 'no key' ELSE 'not found' END AS reason
FROM requests WHERE request_id NOT IN (SELECT k FROM request_cycles)"""

LOOKUP_KEY_PROFILE_SQL = (CYCLE_BASE_SQL + _REQUESTS_SQL
                          + _sql_feed("SELECT * FROM request_cycles", "k") + """
SELECT key_kind, outcome, CAST(count(*) AS BIGINT) AS requests,
       CAST(coalesce(sum(n_items), 0) AS BIGINT) AS items
FROM (SELECT CASE WHEN v IS NOT NULL AND q IS NOT NULL THEN 'both' WHEN v IS NOT NULL THEN 'vehicle'
                  WHEN q IS NOT NULL THEN 'qrcode' ELSE 'none' END AS key_kind,
             CASE WHEN v IS NULL AND q IS NULL THEN 'no key' WHEN i.n_items > 0 THEN 'answered'
                  ELSE 'not found' END AS outcome, i.n_items
      FROM requests r LEFT JOIN (SELECT k, count(*) AS n_items FROM items GROUP BY k) i
      ON i.k = r.request_id)
GROUP BY key_kind, outcome""")

LATEST_CYCLE_RIDE_BANDS_SQL = CYCLE_BASE_SQL + """,
latest AS (SELECT total_rides FROM cycles QUALIFY row_number() OVER
           (PARTITION BY vehicle_id ORDER BY time_cycle_started DESC, deployment_id DESC) = 1)
SELECT b.band, CAST(count(l.total_rides) AS BIGINT) AS vehicles
FROM (VALUES ('0', 0, 0), ('1-4', 1, 4), ('5+', 5, 9223372036854775807)) b(band, lo, hi)
LEFT JOIN latest l ON l.total_rides BETWEEN b.lo AND b.hi GROUP BY b.band"""
