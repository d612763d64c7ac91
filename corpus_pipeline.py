"""From raw documents to packed training batches, in five stages.

Each stage takes the Spark session, the documents that the stage before it
kept, and the folder of the input tables.  Stages are written as Parquet and
read again, so each starts from a table and a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.llm import language, packing, pieces, pii, quality, simhash
from loanstar.session import job, work_path
from loanstar.sources.sinks import publish_table
from loanstar.sources.tables import read_table

#: Below this probability of its best language, a text counts as having none.
MIN_LANGUAGE_SCORE = 0.5


@job
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages; texts without letters go."""
    model = language.train(docs, "doc_id")
    named = language.identify_language(docs.withColumn("_text", F.col("text")), model, "_text")
    return named.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


@job
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.quality_cascade(docs).where(F.col(quality.REJECTED_BY).isNull()).select(*docs.columns)


@job
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


@job
def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets and n_chars brought up to date."""
    found = pii.find_personal_data(docs).withColumn("text", pii.redact(F.col("text"), F.col("personal_data")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@job
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their count of SentencePiece tokens, length bucket, batch and place in it."""
    counted = docs.withColumn("n_tokens", pieces.token_count(F.col("text"), pieces.read_model()))
    counted = publish_table(counted, f"{work_path(spark, 'packing')}/counted")
    return packing.pack_by_length(counted, "n_tokens", ["doc_id"])


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


@job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents; returns the last stage's result."""
    out = work_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{out}/{name}")
    return docs
