"""Typed feeds, rule checks, quarantined rejects and clean feeds.

Each feed has a fixed list of named rules.  Rule names are output data and are
kept exactly as published downstream, including the double space before the
end column in the pickups and rides time-order rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import (
    CHECKS_COL, Rule, check, mark_latest, non_negative, not_after, not_null,
    split_checked, valid_latitude, valid_longitude)
from ..session import checkpoint_root, materialize, use_utc
from ..sources.feeds import (
    DEPLOYMENTS, FEEDS, PICKUPS, RIDES, ROW_UID, Feed, feed_path, read_raw, read_typed, typed)
from ..sources.sinks import commit_run, new_run, write_json

LATEST = "_is_latest"

# Rule names of each feed, in the order they are listed in quality_checks.
DEPLOYMENT_RULE_NAMES = [
    "Null value on task_id",
    "Null value on vehicle_id",
    "Null value on time_task_created",
    "Null value on time_task_resolved",
    "time_task_created is not smaller than or equal to time_task_resolved",
    "duplicated task_id",
]
PICKUP_RULE_NAMES = [
    "Null value on task_id",
    "Null value on vehicle_id",
    "Null value on qr_code",
    "Null value on time_task_created",
    "Null value on time_task_resolved",
    "time_task_created is not smaller than or equal to  time_task_resolved",
    "duplicated task_id",
]
RIDE_RULE_NAMES = [
    "Null value on ride_id",
    "Null value on vehicle_id",
    "Null value on time_ride_start",
    "Null value on time_ride_end",
    "Null value on start_lat",
    "Null value on start_lng",
    "Null value on end_lat",
    "Null value on end_lng",
    "Null value on gross_amount",
    "time_ride_start is not smaller than or equal to  time_ride_end",
    "Invalid start_lat",
    "Invalid end_lat",
    "Invalid start_lng",
    "Invalid end_lng",
    "Invalid gross_amount",
    "duplicated ride_id",
]
RULE_NAMES = {"deployments": DEPLOYMENT_RULE_NAMES, "pickups": PICKUP_RULE_NAMES,
              "rides": RIDE_RULE_NAMES}


def _conditions(feed: Feed) -> list:
    """Pass conditions in the same order as the feed's rule names."""
    conds = [not_null(c) for c in feed.columns]
    if feed is RIDES:
        conds.append(not_after("time_ride_start", "time_ride_end"))
        conds += [valid_latitude("start_lat"), valid_latitude("end_lat"),
                  valid_longitude("start_lng"), valid_longitude("end_lng"),
                  non_negative("gross_amount")]
    else:
        conds.append(not_after("time_task_created", "time_task_resolved"))
    conds.append(f"`{LATEST}`")
    return conds


def feed_rules(feed: Feed) -> list[Rule]:
    """The feed's rules; the last one needs the ``_is_latest`` flag column."""
    names = RULE_NAMES[feed.name]
    conds = _conditions(feed)
    assert len(names) == len(conds)
    return [Rule(n, c) for n, c in zip(names, conds)]


def latest_order(feed: Feed) -> list[str]:
    """Ranking of copies of an id: version time, then the other columns."""
    return [feed.version_col] + [c for c in feed.columns if c != feed.version_col]


@dataclass
class CheckedFeed:
    """A feed's typed rows with their failed rules, split both ways."""

    feed: Feed
    checked: DataFrame  # typed columns, _row_uid and quality_checks

    @property
    def rejects(self) -> DataFrame:
        return split_checked(self.checked)[1].select(*self.feed.columns, CHECKS_COL)

    @property
    def clean(self) -> DataFrame:
        return split_checked(self.checked)[0].select(*self.feed.columns)


def check_feed(typed_rows: DataFrame, feed: Feed) -> CheckedFeed:
    """Apply the feed's rules to typed rows carrying ``_row_uid``."""
    flagged = mark_latest(typed_rows, feed.id_col, latest_order(feed), ROW_UID, LATEST)
    checked = check(flagged, feed_rules(feed)).drop(LATEST)
    return CheckedFeed(feed, checked)


def clean_rows(typed_rows: DataFrame, feed: Feed) -> DataFrame:
    """The rows of ``check_feed(...).clean``, for jobs that do not need the rejects.

    Only the latest version of an id can be clean, so rows are grouped by id once
    and no row is joined back.
    """
    return split_checked(check_latest(typed_rows.where(F.col(feed.id_col).isNotNull()), feed).drop("versions"))[0]


def check_latest(typed_rows: DataFrame, feed: Feed) -> DataFrame:
    """The latest version of every id with its failed rules, and the id's number of rows as ``versions``.

    All other versions of an id are rejected as duplicates.  Rows without an id count as versions of one.
    """
    order = [c for c in latest_order(feed) if c != feed.id_col]
    doubles = [f.name for f in feed.schema.fields if f.dataType.typeName() == "double"]
    # Versions that rank the same are equal but for the sign of a zero; the row id decides between these.
    tie = [F.expr(f"CASE WHEN 0 IN ({', '.join(doubles)}) THEN {ROW_UID} END AS tie")] if doubles else []
    latest = typed_rows.groupBy(feed.id_col).agg(
        F.max(F.struct(*order, *tie)).alias("_latest"), F.count(F.lit(1)).alias("versions")).select(feed.id_col, "_latest.*", "versions")
    return check(latest.select(*feed.columns, "versions"), feed_rules(feed)[:-1])


def load_checked(spark: SparkSession, data_dir: str, feed: Feed) -> CheckedFeed:
    use_utc(spark)
    raw = read_raw(spark, feed_path(data_dir, feed.name))
    return check_feed(typed(raw, feed, keep_uid=True), feed)


def load_clean(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Clean rows of the three feeds, keyed by feed name."""
    use_utc(spark)
    return {name: clean_rows(read_typed(spark, data_dir, f, keep_uid=True), f) for name, f in FEEDS.items()}


def quarantine(checked: CheckedFeed, root: str) -> str:
    """Write the feed's rejects as JSON Lines and publish them in place of earlier ones.

    Returns the folder; ``latest_run(spark, root)`` names the newest one.
    """
    spark = checked.checked.sparkSession
    run_id, folder = new_run(root)
    write_json(checked.rejects, folder)
    commit_run(spark, root, run_id)
    return folder


def load_quarantined(spark: SparkSession, data_dir: str, feed: Feed) -> CheckedFeed:
    """Check a feed once, and set its rejects aside under the shared folder."""
    checked = CheckedFeed(feed, materialize(load_checked(spark, data_dir, feed).checked))
    quarantine(checked, f"{checkpoint_root(spark)}/fleetcycles/rejects/{feed.name}")
    return checked


# Queries over a data folder holding the raw feed tables.

def typed_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered deployments row under the declared typed schema."""
    use_utc(spark)
    return typed(read_raw(spark, feed_path(data_dir, "deployments")), DEPLOYMENTS)


def typed_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered pickups row under the declared typed schema."""
    use_utc(spark)
    return typed(read_raw(spark, feed_path(data_dir, "pickups")), PICKUPS)


def typed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered rides row under the declared typed schema."""
    use_utc(spark)
    return typed(read_raw(spark, feed_path(data_dir, "rides")), RIDES)


def deployment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed deployments rows failing any rule, with the names of the failed rules."""
    return load_quarantined(spark, data_dir, DEPLOYMENTS).rejects


def pickup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pickups rows failing any rule, with the names of the failed rules."""
    return load_quarantined(spark, data_dir, PICKUPS).rejects


def ride_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rides rows failing any rule, with the names of the failed rules."""
    return load_quarantined(spark, data_dir, RIDES).rejects


def clean_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployments that pass every rule: one row per task id."""
    return load_quarantined(spark, data_dir, DEPLOYMENTS).clean


def clean_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups that pass every rule: one row per task id."""
    return load_quarantined(spark, data_dir, PICKUPS).clean


def clean_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that pass every rule: one row per ride id."""
    return load_quarantined(spark, data_dir, RIDES).clean


def rule_profile(checked: CheckedFeed) -> DataFrame:
    """Failures per rule of one feed, every rule listed, with rates.

    One pass over the checked rows counts each rule with ``count_if``; the
    wide row is then unpivoted into one row per rule.
    """
    names = RULE_NAMES[checked.feed.name]
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.size(CHECKS_COL) > 0).alias("rejected_rows")]
    aggs += [F.count_if(F.array_contains(CHECKS_COL, n)).alias(f"r{i}") for i, n in enumerate(names)]
    wide = checked.checked.agg(*aggs)
    stack = F.inline(F.array(*[
        F.struct(F.lit(i).alias("rule_no"), F.lit(n).alias("rule"), F.col(f"r{i}").alias("failures"))
        for i, n in enumerate(names)]))
    return (wide.select("rows", "rejected_rows", stack)
            .select(F.lit(checked.feed.name).alias("feed"), "rule", "failures", "rows",
                    F.try_divide("failures", "rows").alias("failure_rate"),
                    "rejected_rows"))


def quality_rule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each named rule fails, per feed, with every rule listed."""
    parts = [rule_profile(load_checked(spark, data_dir, f)) for f in FEEDS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the same results, over the raw tables registered
# as views named deployments, pickups and rides.  It ranks copies with
# row_number instead of a grouped max, and is used to test the jobs above.

def _sql_time(c: str) -> str:
    return (f"try_strptime(trim(replace({c}, 'UTC', '')), "
            f"['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])")


def _sql_num(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def _sql_typed(feed: Feed) -> str:
    cols = []
    for f in feed.schema.fields:
        t = f.dataType.typeName()
        expr = _sql_time(f.name) if t == "timestamp" else _sql_num(f.name) if t == "double" else f.name
        cols.append(f"{expr} AS {f.name}")
    return f"typed_{feed.name} AS (SELECT {', '.join(cols)} FROM {feed.name})"


def _sql_checked(feed: Feed) -> str:
    conds = [f"{c} IS NOT NULL" for c in feed.columns]
    if feed is RIDES:
        conds += ["time_ride_start <= time_ride_end",
                  "start_lat BETWEEN -90 AND 90", "end_lat BETWEEN -90 AND 90",
                  "start_lng BETWEEN -180 AND 180", "end_lng BETWEEN -180 AND 180",
                  "gross_amount >= 0"]
    else:
        conds.append("time_task_created <= time_task_resolved")
    conds.append("rn = 1")
    names = RULE_NAMES[feed.name]
    reasons = ", ".join(f"CASE WHEN {c} THEN NULL ELSE '{n}' END" for c, n in zip(conds, names))
    order = ", ".join(f"{c} DESC NULLS LAST" for c in latest_order(feed))
    cols = ", ".join(feed.columns)
    return (f"ranked_{feed.name} AS (SELECT *, row_number() OVER (PARTITION BY {feed.id_col} "
            f"ORDER BY {order}) AS rn FROM typed_{feed.name}), "
            f"checked_{feed.name} AS (SELECT {cols}, "
            f"list_filter([{reasons}], lambda x: x IS NOT NULL) AS quality_checks "
            f"FROM ranked_{feed.name}), "
            f"clean_{feed.name} AS (SELECT {cols} FROM checked_{feed.name} "
            f"WHERE len(quality_checks) = 0)")


# CTE bodies defining typed_*, checked_* and clean_* for the three feeds.
FEEDS_SQL = ", ".join([_sql_typed(f) for f in FEEDS.values()]
                      + [_sql_checked(f) for f in FEEDS.values()])

TYPED_DEPLOYMENTS_SQL = f"WITH {FEEDS_SQL} SELECT * FROM typed_deployments"
TYPED_PICKUPS_SQL = f"WITH {FEEDS_SQL} SELECT * FROM typed_pickups"
TYPED_RIDES_SQL = f"WITH {FEEDS_SQL} SELECT * FROM typed_rides"
DEPLOYMENT_REJECTS_SQL = f"WITH {FEEDS_SQL} SELECT * FROM checked_deployments WHERE len(quality_checks) > 0"
PICKUP_REJECTS_SQL = f"WITH {FEEDS_SQL} SELECT * FROM checked_pickups WHERE len(quality_checks) > 0"
RIDE_REJECTS_SQL = f"WITH {FEEDS_SQL} SELECT * FROM checked_rides WHERE len(quality_checks) > 0"
CLEAN_DEPLOYMENTS_SQL = f"WITH {FEEDS_SQL} SELECT * FROM clean_deployments"
CLEAN_PICKUPS_SQL = f"WITH {FEEDS_SQL} SELECT * FROM clean_pickups"
CLEAN_RIDES_SQL = f"WITH {FEEDS_SQL} SELECT * FROM clean_rides"


def _sql_profile(feed: Feed) -> str:
    rules = " UNION ALL ".join(f"SELECT '{n}' AS rule" for n in RULE_NAMES[feed.name])
    c = f"checked_{feed.name}"
    return (f"SELECT feed, rule, failures, rows, failures / rows AS failure_rate, rejected_rows "
            f"FROM (SELECT '{feed.name}' AS feed, r.rule, "
            f"CAST((SELECT count(*) FROM {c} c WHERE list_contains(c.quality_checks, r.rule)) "
            f"AS BIGINT) AS failures, CAST((SELECT count(*) FROM {c}) AS BIGINT) AS rows, "
            f"CAST((SELECT count(*) FROM {c} WHERE len(quality_checks) > 0) AS BIGINT) "
            f"AS rejected_rows FROM ({rules}) r)")


QUALITY_RULE_PROFILE_SQL = (f"WITH {FEEDS_SQL} "
                            + " UNION ALL ".join(_sql_profile(f) for f in FEEDS.values()))
