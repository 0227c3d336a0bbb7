"""Turns raw documents into token ids for training, stage by stage.

Each stage is a function of (spark, docs, folder) that works on all documents
its predecessor kept.  Between stages the documents are stored as Parquet, so a
lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.llm.byte_bpe import encode_texts, production_ranks
from airshed.llm.decontamination import remove_passages
from airshed.llm.exact_dedup import drop_duplicates
from airshed.llm.language import keep_clear_language
from airshed.llm.simhash import drop_near_duplicates
from airshed.llm.texts import documents
from airshed.session import job_folder


def clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_clear_language(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(spark, docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark items out, so that benchmarks stay fair."""
    return remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), length="n_chars")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left; language and source stay for the training mix."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), production_ranks())


STAGES = [
    ("language identification", clear_language),
    ("exact deduplication", exact_duplicates),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("byte-level BPE encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = job_folder(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
