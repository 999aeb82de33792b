"""Prepare a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; run() writes
every result to the shared folder and reads it again, so a lost executor or a
stopped job costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetcycles.llm import decontamination, mixing, quality_rules, simhash_dedup, substring_dedup
from fleetcycles.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.keep_one(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts, and drop texts of which too few words are left."""
    out = substring_dedup.remove_repeats(docs)
    out = out.where(f"n_removed = 0 OR n_words - n_removed >= {quality_rules.LEAST_WORDS}")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents to the sources' target weights, with the number of copies of each."""
    return mixing.mixed(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicate removal", near_duplicates),
    ("substring dedup", repeated_passages),
    ("benchmark decontamination", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents under ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
