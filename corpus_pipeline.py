"""A corpus pipeline: language filter, near-duplicate removal, redaction, mixing and encoding.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of the input tables. All stages but the last return the
columns of ``documents``. ``run`` applies them in order; each result is written
as Parquet in the shared folder and read again, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.language import UNKNOWN, identify, learn_filters
from ledgerline.llm.mixing import plan_mix
from ledgerline.llm.personal import redact
from ledgerline.llm.pieces import encode_documents
from ledgerline.llm.queries import piece_model
from ledgerline.llm.simhash import near_duplicates
from ledgerline.operators.sequence import materialise

#: A text is kept if its language knows at least this share of its n-grams.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose n-grams no learned language knows."""
    labelled = identify(docs, learn_filters(docs), lang_name="_lang", score_name="_score")
    return labelled.where((F.col("_lang") != UNKNOWN) & (F.col("_score") >= LEAST_SCORE)).drop("_lang", "_score")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, where NULL comes last.

    Every row is a document of its own, also if its id is NULL or repeated.
    """
    rows = materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(rows, key="_row", shingle=3, most_bits=3).join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = found.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by labels."""
    redacted = redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the sources' target weights ask for.

    Documents are told apart by id, source and text together, so ids may be
    NULL or repeated. Rows equal in all three are taken equally often.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    copies = plan_mix(keyed, key="_key").groupBy("_key").agg(F.max("copies").alias("copies")).where("copies > 0")
    return keyed.join(copies, "_key").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text into pieces, with the source bytes of each."""
    return encode_documents(docs, piece_model()).drop("text")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("personal_data", without_personal_data),
    ("mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
