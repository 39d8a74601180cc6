"""Corpus operators applied to the whole tables of a folder.

Each function takes the session and a folder that holds the Parquet tables
``documents``, ``pages`` or ``embeddings``, and returns one row per row read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.caps import near_vectors
from ledgerline.llm.language import in_fold, predict_languages
from ledgerline.llm.maxent import score_texts
from ledgerline.llm.mixing import plan_mix
from ledgerline.llm.personal import report_personal
from ledgerline.llm.phrases import collocations
from ledgerline.llm.pieces import digest_documents
from ledgerline.llm.repetition import repetition_rules
from ledgerline.llm.secrets import report_secrets
from ledgerline.llm.simhash import near_duplicates
from ledgerline.llm.warc import archive_round_trip


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written as a WARC record and read back: size, digest, and what it revisits."""
    return archive_round_trip(spark.read.parquet(f"{root}/pages.parquet"))


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it is kept."""
    return repetition_rules(spark.read.parquet(f"{root}/documents.parquet"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words that the mix takes from it."""
    return plan_mix(spark.read.parquet(f"{root}/documents.parquet")).drop("copies")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts by kind, the rules' digest and all spans."""
    return report_personal(spark.read.parquet(f"{root}/documents.parquet"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts by kind, the rules' digest and all spans."""
    return report_secrets(spark.read.parquet(f"{root}/documents.parquet"))


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled ones."""
    return predict_languages(spark.read.parquet(f"{root}/documents.parquet"))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded into pieces and decoded again: counts and digests."""
    return digest_documents(spark.read.parquet(f"{root}/documents.parquet"), piece_model())


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and its class of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near duplicates, and its class of them."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under word counts and under the model, learned from six of seven documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = in_fold("doc_id", 7, 2)
    scored = score_texts(docs, docs.where(~held))
    return scored.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), *scored.columns[1:])


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases whose words keep together most."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
