"""Retention of delivered feed files.

Deployments are kept for 7 days and pickups and rides for 14, counted in file
dates up to and including ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feeds import FEEDS, feed_path, read_raw
from .reports import file_date

# Days of delivered files kept per feed.
RETENTION_DAYS = {"deployments": 7, "pickups": 14, "rides": 14}


def files_in_window(raw: dict[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
    """Kept files per feed with their row counts; files outside the window give no row."""
    files = None
    for name, df in raw.items():
        part = (df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("feed"), "source_file",
                        file_date().alias("file_date"), "rows"))
        files = part if files is None else files.unionByName(part)
    ref = (files.agg(F.max("file_date")).scalar() if as_of is None
           else F.lit(as_of).cast("date"))
    keep = F.lit(False)
    for name, days in RETENTION_DAYS.items():
        keep = keep | ((F.col("feed") == name)
                       & F.col("file_date").between(F.date_sub(ref, days - 1), ref))
    return files.where(keep)


def feed_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files inside the retention window, with their rows."""
    raw = {name: read_raw(spark, feed_path(data_dir, name)) for name in FEEDS}
    return files_in_window(raw)


# Reference SQL (DuckDB) over the raw tables.

def _sql_files(name: str) -> str:
    return (f"SELECT '{name}' AS feed, source_file, "
            f"CAST(strptime(regexp_extract(source_file, '(\\d{{8}})', 1), '%Y%m%d') AS DATE) AS file_date, "
            f"CAST(count(*) AS BIGINT) AS rows FROM {name} GROUP BY source_file")


FEED_RETENTION_SQL = (
    "WITH files AS (" + " UNION ALL ".join(_sql_files(n) for n in RETENTION_DAYS) + ") "
    "SELECT feed, source_file, file_date, rows FROM files "
    "WHERE file_date BETWEEN (SELECT max(file_date) FROM files) "
    "- (CASE feed WHEN 'deployments' THEN 6 ELSE 13 END) AND (SELECT max(file_date) FROM files)")
