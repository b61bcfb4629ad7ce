"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of ``(spark, docs, data_dir)``; its result is written
as Parquet and read again as the next one's ``docs``.  ``data_dir`` also holds
the ``labels`` that the classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.llm.jobs import PACKING_TOKENIZER, table
from scorewright.llm.mixing import mix
from scorewright.llm.near_duplicates import keep_one_of_each_group
from scorewright.llm.packing import pack_documents
from scorewright.llm.quality import keep_good
from scorewright.llm.storage import stored
from scorewright.llm.token_ids import tokenizer_path
from scorewright.llm.toxicity import keep_civil


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely civil than toxic."""
    return keep_civil(docs, table(spark, data_dir, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
