"""Feed tables read as streams of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feeds import FEEDS, ROW_UID

FEED_COL = "feed"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    File streams watch folders or globs; a single landed table file is
    addressed by a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if "*" in path or "[" in path or not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Raw rows of a feed as a stream, each with its stable ``_row_uid``."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(stream_path(spark, path))
    return df.withColumn(ROW_UID, F.struct(F.col("_metadata.file_path").alias("file"),
                                           F.col("_metadata.row_index").alias("row")))


def read_events_stream(spark: SparkSession, paths: dict[str, str],
                       max_files: int | None = None) -> DataFrame:
    """The three feeds as one stream: each row tagged with its feed, columns merged by name."""
    out = None
    for name in FEEDS:
        s = read_feed_stream(spark, paths[name], max_files).withColumn(FEED_COL, F.lit(name))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def split_feeds(batch: DataFrame, raw_columns: dict[str, list[str]]) -> dict[str, DataFrame]:
    """One micro-batch of the merged stream split back into the three raw feeds."""
    return {name: batch.where(F.col(FEED_COL) == name).select(*cols)
            for name, cols in raw_columns.items()}
