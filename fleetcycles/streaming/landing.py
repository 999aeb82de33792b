"""Landing of micro-batches, idempotent per batch id.

Each micro-batch's rows become the partition named after the batch id, so a
batch that is retried after a failure takes the place of its own earlier output
and nothing is lost or repeated.  Together with the stream's checkpoint this
gives exactly-once landing.  No file is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.sinks import read_partitions, replace_partitions

BATCH_COL = "batch_id"


def land(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    replace_partitions(df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), folder, BATCH_COL, [batch_id], cluster=False)


def landed(spark: SparkSession, folder: str, schema: StructType,
           upto: int | None = None, keep_batch: bool = False) -> DataFrame:
    """Rows landed so far, from batches up to ``upto`` when given."""
    full = StructType(schema.fields + [StructField(BATCH_COL, LongType(), True)])
    df = read_partitions(spark, folder, full)
    if upto is not None:
        df = df.where(F.col(BATCH_COL) <= upto)
    return df if keep_batch else df.drop(BATCH_COL)
