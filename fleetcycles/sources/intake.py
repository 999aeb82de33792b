"""Delivered CSV files, loaded exactly as written.

Values may hold separators, doubled quotes and line breaks.  A record whose
number of fields is not that of its header cannot be read by column name; it is
set aside with its full text instead of being padded or cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import materialize, use_utc
from .feeds import FEEDS, ROW_UID
from .sinks import commit_run, new_run, write_json

PROBLEM, RECORD, SOURCE = "problem", "record", "source_file"
# Stands for a field with nothing in it, which is NULL; two quotes are empty text.
NOTHING = "\x00"


def read_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Every record of the CSV files under ``path``, values as text, with ``source_file``.

    ``source_file`` is the file's name, or the value of a folder named
    ``source_file=...``.  ``problem`` is NULL, or 'short' or 'long' for a record
    with fewer or more fields than the header; its values are NULL and
    ``record`` holds its text.  Columns are known by the header's names; files
    with different headers in one load are an error.  A file is read by one task,
    as only its beginning tells where quoted line breaks are.
    """
    options = {"header": True, "sep": sep, "quote": '"', "escape": '"', "multiLine": True, "nullValue": NOTHING,
               "emptyValue": "", "enforceSchema": False, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD, "columnPruning": False}
    named = spark.read.options(**options).csv(path)
    fields = [c for c in named.columns if c != SOURCE]
    schema = StructType([StructField(c, StringType()) for c in [*fields, RECORD]])
    rows = spark.read.options(**options).schema(schema).csv(path)
    if SOURCE not in rows.columns:
        rows = rows.withColumn(SOURCE, F.col("_metadata.file_name"))
    unquoted = F.regexp_replace(RECORD, '"[^"]*"', "")
    found = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(sep), F.lit(""))) + 1
    problem = F.when(F.col(RECORD).isNotNull(), F.when(found < len(fields), "short").otherwise("long"))
    return rows.select(*[F.when(F.col(RECORD).isNull(), F.col(c)).alias(c) for c in fields],
                       F.col(SOURCE).cast("string").alias(SOURCE), problem.alias(PROBLEM), RECORD)


def take_in(spark: SparkSession, paths: dict[str, str], root: str, sep: str = ",") -> dict[str, DataFrame]:
    """Load the delivered files of each feed and store the records that don't fit their header.

    The stored records (feed, source_file, problem, record) are published as JSON
    Lines under ``root``.  Returns per feed one row per record: the feed's
    columns, source_file and problem; other columns of the files are dropped.
    """
    use_utc(spark)
    loaded, misfits = {}, None
    for name, path in paths.items():
        records = materialize(read_records(spark, path, sep))   # both results from one pass over the files
        loaded[name] = records.select(*FEEDS[name].columns, SOURCE, PROBLEM)
        own = records.where(F.col(PROBLEM).isNotNull()).select(F.lit(name).alias("feed"), SOURCE, PROBLEM, RECORD)
        misfits = own if misfits is None else misfits.unionByName(own)
    run_id, folder = new_run(root)
    write_json(misfits, folder)
    commit_run(spark, root, run_id)
    return loaded


def fitting(loaded: DataFrame) -> DataFrame:
    """The records of ``take_in`` that fit their header, with a row id as the jobs over raw feeds need it."""
    row = F.struct(F.col(SOURCE).alias("file"), F.monotonically_increasing_id().alias("row"))
    return loaded.withColumn(ROW_UID, row).where(F.col(PROBLEM).isNull()).drop(PROBLEM)
