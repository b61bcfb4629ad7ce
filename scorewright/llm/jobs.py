"""Corpus jobs by name: each takes ``(spark, data_dir)`` and returns one row per document, page, piece or hit.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).  Tokenizer files are read from
``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.fingerprints import fingerprints
from scorewright.llm.html_text import extract_text
from scorewright.llm.licences import find_licences
from scorewright.llm.mixing import copies_to_take
from scorewright.llm.near_duplicates import near_duplicates
from scorewright.llm.packing import pack_documents
from scorewright.llm.quality import score_quality
from scorewright.llm.signature_join import linked_documents
from scorewright.llm.token_files import tokenized_documents
from scorewright.llm.token_ids import tokenizer_path
from scorewright.llm.toxicity import grade_toxicity
from scorewright.llm.vector_search import nearest_vectors
from scorewright.llm.whitening import leading_components

PACKING_TOKENIZER = "byte_bpe_50k.json"
FILES_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from each document, sources weighted 5, 2, 1 in turn."""
    return copies_to_take(table(spark, data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families that each document announces."""
    return find_licences(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group and number of links (five-word n-grams, Jaccard 0.8)."""
    return near_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that aren't held out."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, compared with each other and with the next document's."""
    return fingerprints(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones."""
    return grade_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, data_dir, "pages"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, size and checksum in the token files that this job writes and reads back."""
    return tokenized_documents(table(spark, data_dir, "documents"), tokenizer_path(FILES_TOKENIZER))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinates of every embedding on the four whitened components of largest spread."""
    return leading_components(table(spark, data_dir, "embeddings"), 4)


def linked_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document (three-word shingles, Jaccard 0.85), found by their signatures."""
    return linked_documents(table(spark, data_dir, "documents"))
