"""Writers and readers for published outputs, with whole-run publication.

A batch run writes every output into a folder of its own under the output
root, and only then adds a commit marker named after the run.  Readers take the
newest committed run, so a run stopped part way is never seen and outputs of
two runs are never mixed.  File operations go through Hadoop's FileSystem API,
so the root can be any storage the cluster can reach.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Times keep microseconds and an explicit offset, so a round trip is exact
# whatever the reader's session time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# CSV text of a NULL; empty text stays a quoted empty field, so the two differ.
# Real text that starts with a backslash gets a second one, so it never reads as NULL.
CSV_NULL = "\\N"
# Quotes are doubled inside quoted text; backslashes and outer spaces are plain text.
CSV_OPTIONS = {"header": True, "nullValue": CSV_NULL, "timestampFormat": TIMESTAMP_FORMAT, "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
COMMITS = "_commits"
RUNS = "runs"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` as CSV files with a header."""
    marked = {c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c))
              for c, kind in df.dtypes if kind == "string"}
    df.withColumns(marked).write.options(**CSV_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` as JSON Lines, NULL fields kept."""
    (df.write.option("timestampFormat", TIMESTAMP_FORMAT)
     .option("ignoreNullFields", False).json(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back under its declared schema.

    Columns are checked against the header by name, so a file whose columns
    come in another order is rejected instead of misread.  NULLs, written as
    ``\\N``, are NULL again and empty text stays empty.
    """
    df = (spark.read.options(**CSV_OPTIONS).option("enforceSchema", False).option("multiLine", True)
          .option("mode", "FAILFAST").schema(schema).csv(path))
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), F.substring(c, 2, 2 ** 31 - 1)).otherwise(F.col(c))
                           for c, kind in df.dtypes if kind == "string"})


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.option("timestampFormat", TIMESTAMP_FORMAT).schema(schema).json(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _version() -> str:
    """A new name; names sort in the order they are made."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_run(root: str) -> tuple[str, str]:
    """(run id, folder) for a new run; ids sort in start order."""
    run_id = _version()
    return run_id, f"{root.rstrip('/')}/{RUNS}/{run_id}"


def commit_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Make a finished run visible by creating its commit marker."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{COMMITS}/{run_id}")
    fs.create(p, False).close()


def latest_run(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed run under ``root``."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(p):
        raise FileNotFoundError(f"no committed run under {root}")
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    if not names:
        raise FileNotFoundError(f"no committed run under {root}")
    return f"{root.rstrip('/')}/{RUNS}/{names[-1]}"


# Partitioned tables that change in place for their readers, but not on disk:
# every update writes new partition folders, and a manifest then names the folder
# of each partition.  Readers follow the newest manifest, so an update stopped
# part way changes nothing, and running it again finishes it.

def live_partitions(spark: SparkSession, root: str) -> dict[str, str]:
    """Version folder of each partition (``column=value``) of the table at ``root``."""
    fs, p = _fs(spark, f"{root}/manifests")
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
    names = [n for n in names if n.endswith(".json")]
    return json.loads(spark.read.text(f"{root}/manifests/{names[-1]}", wholetext=True).first()[0]) if names else {}


def replace_partitions(content: DataFrame, root: str, column: str, values: Iterable, cluster: bool = True) -> None:
    """Make ``content`` the rows of the partitions it has and of those named in ``values``.

    A partition in ``values`` without rows disappears.  All other partitions stay.
    Rows are clustered by partition first, a large one over several tasks;
    ``cluster=False`` saves that for content of a single partition.
    """
    publish_partitions(content.sparkSession, root, write_partitions(content, root, column, cluster), column, values)


def write_partitions(content: DataFrame, root: str, column: str, cluster: bool = True) -> dict[str, str]:
    """Store ``content`` beside the table at ``root``, unseen by its readers; returns the version folder of each partition."""
    content = content.hint("rebalance", column) if cluster else content
    version = _version()
    content.write.option("compression", "zstd").partitionBy(column).parquet(f"{root}/parts/version={version}")
    fs, p = _fs(content.sparkSession, f"{root}/parts/version={version}")
    return {s.getPath().getName(): version for s in fs.listStatus(p) if s.isDirectory()}


def publish_partitions(spark: SparkSession, root: str, new: dict[str, str], column: str, values: Iterable) -> None:
    """Make written partitions visible at once, in place of those of the same name and those named in ``values``."""
    version = _version()
    gone = {f"{column}={v}" for v in values}
    live = {k: v for k, v in live_partitions(spark, root).items() if k not in gone} | new
    fs, part = _fs(spark, f"{root}/manifests/{version}.part")
    out = fs.create(part, False)
    out.write(bytearray(json.dumps(live).encode()))
    out.close()
    fs.rename(part, _fs(spark, f"{root}/manifests/{version}.json")[1])


def read_partitions(spark: SparkSession, root: str, schema: str | StructType,
                    wanted: Callable[[str], bool] = lambda _: True, written: dict[str, str] | None = None) -> DataFrame:
    """The table at ``root`` as of its newest manifest; no rows if there is none.

    Only partitions whose name (``column=value``) is ``wanted`` are read.  With
    ``written``, these partitions are read instead, visible to others or not.
    """
    parts = live_partitions(spark, root) if written is None else written
    paths = [f"{root}/parts/version={v}/{k}" for k, v in parts.items() if wanted(k)]
    if not paths:
        return spark.createDataFrame([], schema).where(F.lit(False))   # known to be empty, so joins with it are left out
    names = spark.createDataFrame([], schema).columns
    return spark.read.schema(schema).option("basePath", f"{root}/parts").parquet(*paths).select(*names)
