"""Piece encoding, archives and language identification: round trips, damage and held-out texts."""

import gzip
import io
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from loanstar.llm import language, pieces, queries, warc


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts(n):
    rng = random.Random(5)
    texts = [None, "", " ", "  a  b ", "▁x▁▁y", "\n\n  \t a", "日本語テキスト 😀 ﬁ", "a" * 5_000, " " * 90 + "x", "\x00\x01", "</s><s>", "long words " * 3_000]
    return texts + ["".join(rng.choice(" ab\nthe▁ing😀é日1 ") for _ in range(rng.randrange(90))) for _ in range(n)]


def test_encoding_equals_the_library_and_decodes(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts(500))], "doc_id long, text string, ids string")
    for row in pieces.encode_documents(docs, model).select("text", "ids", "decoded").collect():
        expected = library.encode(row["text"] or "", add_eos=True)
        assert row["ids"] == expected and row["decoded"] == library.decode(expected)
    assert pieces.encode_documents(docs.limit(0), model).count() == 0


def test_batches_are_packed_by_the_number_of_ids(spark, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", None, "one two, three", "unbelievably long-winded", "汉字没有空格" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = {i: len(library.encode(t or "")) + 1 for i, t in enumerate(texts)}
    assert expected[4] > 200
    for packed in (queries.packed_documents(spark, str(tmp_path)), corpus_pipeline.packed(spark, docs, str(tmp_path))):
        assert {r["doc_id"]: r["n_tokens"] for r in packed.collect()} == expected


def test_own_merging_agrees_with_the_library_before_the_check(model):
    encoder = pieces.PieceEncoder(model)
    words = sorted({w for t in odd_texts(500) if t for w in t.replace("▁", " ").split(" ") if w}, key=len)
    expected = [tuple(ids) for ids in encoder.library.encode(words)]
    marked = [pieces.SPACE + w for w in words]
    assert [encoder._ids(encoder._merge_long(w)) for w in marked] == expected
    together = encoder._merge_together(marked)
    assert all(ids in (None, right) for ids, right in zip(together, expected)) and any(together)


def test_a_difference_from_the_library_is_an_error_that_names_the_word(model):
    encoder = pieces.PieceEncoder(model)
    encoder.pair_ranks = encoder.pair_ranks[::-1].copy()  # deliberately wrong merges
    with pytest.raises(ValueError, match="unmistakable"):
        encoder.encode_words(["unmistakable"])


def test_lengths_equal_the_number_of_ids(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "_CACHED_WORDS", 20)
    docs = spark.createDataFrame([(t,) for t in odd_texts(300)], "text string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, n in docs.select("text", pieces.token_count(F.col("text"), model)).collect():
        assert n == len(library.encode(text or "")) + 1, text


def records(n):
    return [warc.format_record(f"urn:page:{i}", f"http://a/{i}", "2024-01-01T00:00:00Z", f"page {i} ".encode() * 40, None) for i in range(n)]


class Memory(io.BytesIO):
    def size(self):
        return len(self.getbuffer())


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["members", "plain"])
def test_salvage_loses_only_the_damaged_record(pack):
    parts = [pack(r) for r in records(6)]
    # Deliberately corrupted: record 2 has changed bytes, and junk stands before record 4.
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 0xFF
    data = b"".join([*parts[:2], bytes(broken), parts[3], b"\x1f\x8b\x08junk WARC/1.1\r\n", *parts[4:]])
    found = list(warc.salvage(Memory(data)))
    assert [r["record_id"] for r in found if r["record_type"] != "gap"] == [f"urn:page:{i}" for i in (0, 1, 3, 4, 5)]
    gaps = [(r["offset"], r["length"]) for r in found if r["record_type"] == "gap"]
    start = len(parts[0]) + len(parts[1])
    assert gaps == [(start, len(broken)), (start + len(broken) + len(parts[3]), 18)]
    assert sum(r["length"] for r in found) == len(data)


def test_salvage_of_cut_and_empty_archives():
    whole = gzip.compress(records(1)[0])
    kinds = lambda data: [r["record_type"] for r in warc.salvage(Memory(data))]
    assert kinds(b"") == [] and kinds(b"no archive at all") == ["gap"]
    assert kinds(whole + whole[:-9]) == ["response", "gap"] and kinds(whole[5:] + whole) == ["gap", "response"]


def test_pages_survive_the_archive(spark):
    long, short = "<p>é</p>" * 50, "<p>short</p>"
    rows = [(3, "http://c", long), (1, "http://a b", long), (2, None, short), (4, "http://d", short), (5, "http://e", None), (6, "", "x" * 300_000), (1, "http://a b", long)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload_digest string")
    got = warc.read_archives(warc.archive_pages(pages)).collect()
    seen = sorted((r["record_id"], r["record_type"], r["payload_bytes"], r["refers_to"]) for r in got)
    size = len(long.encode())
    assert seen == [
        ("urn:page:1", "response", size, None), ("urn:page:1", "response", size, None), ("urn:page:2", "response", len(short), None),
        ("urn:page:3", "revisit", size, "urn:page:1"), ("urn:page:4", "response", len(short), None), ("urn:page:5", "response", 0, None),
        ("urn:page:6", "response", 300_000, None),
    ]
    assert warc.read_archives(warc.archive_pages(pages.limit(0))).count() == 0


def test_gaps_are_logged_with_their_place(spark, tmp_path):
    # Deliberately corrupted: junk between two records.
    first, second = map(gzip.compress, records(2))
    (tmp_path / "a.warc.gz").write_bytes(first + b"junk" + second)
    found = warc.read_archives(spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "archive string"))
    gaps = warc.log_gaps(found, str(tmp_path / "gaps")).collect()
    assert [(r["offset"], r["length"], bool(r["problem"])) for r in gaps] == [(len(first), 4, True)]


def test_pages_without_an_id_refer_to_their_first_copy(spark):
    pages = spark.createDataFrame([(None, "http://a", "x" * 200), (7, "http://b", "x" * 200)], "page_id long, url string, html string")
    got = {r["record_id"]: (r["record_type"], r["refers_to"]) for r in warc.read_archives(warc.archive_pages(pages)).collect()}
    assert got == {"urn:page:7": ("response", None), "urn:page:": ("revisit", "urn:page:7")}


def test_signs_that_are_no_letters_are_no_words():
    assert language.words_in("½ ² ① 12 _") == [] and language.words_in("Été x²y 3km") == ["été", "x", "y", "km"]


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ei", "be"], "cc": ["é", "eau", "oi", "re"]}
    word = lambda lang: "".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 5)))
    rows = [(i, " ".join(word(lang) for _ in range(12)), lang) for i in range(300) for lang in syllables]
    rows += [(1000, None, "aa"), (1001, "12 34 !", "bb"), (1002, word("cc"), None)]
    labelled = spark.createDataFrame(rows[:600] + rows[900:], "doc_id long, text string, lang string")
    model = language.train(labelled, "doc_id")
    assert model["languages"] == ["aa", "bb", "cc"]
    tested = spark.createDataFrame(rows[600:], "doc_id long, text string, score string")
    got = language.identify_language(tested.withColumn("lang", F.col("score")), model).collect()
    right = [r["lang_pred"] == r["lang"] for r in got if r["doc_id"] < 1000]
    assert np.mean(right) > 0.98 and all(0 <= r["score"] <= 1 for r in got)
    assert {r["doc_id"]: r["lang_pred"] for r in got if r["doc_id"] >= 1000} == {1000: "und", 1001: "und", 1002: "cc"}
    nothing = language.train(labelled.limit(0), "doc_id")
    assert language.identify_language(labelled, nothing).where("lang_pred <> 'und'").count() == 0
