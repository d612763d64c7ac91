"""Jobs over the tables documents and pages: one function for each operation, from table to result.

Each takes the Spark session and the folder that holds the tables as
<name>.parquet, covers the whole table, and returns a DataFrame of digests,
labels or places that can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.llm import contamination, language, minhash, packing, phrases, pieces, pii, quality, sharding, simhash, warc
from loanstar.llm.expressions import let
from loanstar.session import job, work_path
from loanstar.sources.sinks import publish_table
from loanstar.sources.tables import read_table

SHARDS = 16


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


@job
def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's SentencePiece ids and of the text decoded from them.

    tokenizer_dir holds the model file; it defaults to the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = pieces.encode_documents(docs, pieces.read_model(tokenizer_dir))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: its payload's size and digest, and what it refers to.

    Damaged stretches of the archives are listed in a table of gaps.
    """
    out = work_path(spark, "archived_pages")
    records = warc.read_archives(warc.archive_pages(read_table(spark, folder, "pages"))).drop("payload")
    records = publish_table(records, f"{out}/records")
    warc.log_gaps(records, f"{out}/gaps")
    number = lambda column: F.try_element_at(F.split(column, ":"), F.lit(3)).try_cast("long")
    return records.where("record_type <> 'gap'").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )


@job
def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's length in SentencePiece tokens, its bucket, batch and place in it, for the least padding.

    tokenizer_dir is that of encoded_documents.
    """
    n_tokens = pieces.token_count(F.col("text"), pieces.read_model(tokenizer_dir))
    docs = read_table(spark, folder, "documents").select("doc_id", n_tokens.alias("n_tokens"))
    docs = publish_table(docs, f"{work_path(spark, 'packing')}/lengths")
    return packing.pack_by_length(docs, "n_tokens", ["doc_id"])


@job
def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality figures, and whether the rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", _text().alias("text"))
    words = let(quality.words_of(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), quality.repeated_words(w).cast("long").alias("n_repeat_words")))
    judged = quality.quality_cascade(docs, skip=("too_few_words", "repeated_words")).withColumn("words", words)
    figures = judged.select(
        "doc_id", "words.n_words", quality.word_chars(F.col("text")).cast("long").alias("word_chars"),
        quality.symbol_count(F.col("text")).cast("long").alias("n_symbols"),
        quality.duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"), "words.n_repeat_words", quality.REJECTED_BY,
    )
    failed = (F.col("n_words") < quality.MIN_WORDS) | (F.col("n_repeat_words") > quality.MAX_REPEATED_SHARE * F.col("n_words"))
    return figures.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col(quality.REJECTED_BY).isNull()).alias("kept"),
    )


@job
def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it after a uniform shuffle; shard sizes differ by one row at most."""
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(_text()) + 1).cast("long").alias("size"), F.crc32(_text().cast("binary")).alias("text_crc32")
    )
    placed = sharding.shuffle_into_shards(rows, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


@job
def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts of the fixed kinds, their digest, and the places of all spans."""
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    fixed = F.filter("personal_data", lambda s: s["kind"] != pii.KINDS[-1])
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.KINDS[:-1]), F.sha2(F.array_join(F.transform(fixed, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("personal_data", place), ",").alias("spans"),
    )


@job
def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, predicted from its text by a model learned on three quarters of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = language.train(docs.where("not held_out"), "doc_id")
    return language.identify_language(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


@job
def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


@job
def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates: texts whose five-word shingles are at least 80% alike."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


@job
def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The word combinations of each language that say more than their parts, best first."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))


@job
def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those of them that benchmark items share, and a digest of these items."""
    found = contamination.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
