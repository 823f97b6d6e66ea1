"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; all but the last return the
columns of ``docs``. ``run`` writes each stage's result to the session's shared folder and hands the
written table to the next, so a stage that fails is repeated alone.

The stages set the session to hand ``ROWS_AT_A_TIME`` rows at a time to Python. Documents can be long,
and batches of Spark's usual size, with their copies on both sides, would take much of an executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinrate.llm.exact_dedup import drop_exact_duplicates
from kinrate.llm.near_dedup import Similarity, drop_near_duplicates
from kinrate.llm.packing import pack_documents
from kinrate.llm.personal_data import mask_personal_data
from kinrate.llm.quality import keep_good_documents
from kinrate.llm.text import read_tokenizer
from kinrate.session import new_run_dir
from kinrate.sources.tables import read_table


ROWS_AT_A_TIME = 500
REMEMBERED_WORDS = 50_000  # by the packing of each Python worker, which shares the executor with all stages


def short_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_A_TIME))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the weighed quality rules find good."""
    short_batches(spark)
    return keep_good_documents(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word sequences."""
    short_batches(spark)
    return drop_near_duplicates(docs, Similarity(size=5, percent=80))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    short_batches(spark)
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of fixed length; one row per piece of a document."""
    short_batches(spark)
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"), remember=REMEMBERED_WORDS)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a dataset folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{i}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
