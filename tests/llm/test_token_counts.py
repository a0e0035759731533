"""Token counts against encoding every text with the tokenizers library."""

import os

from tokenizers import Tokenizer

from quarry.llm import queries
from quarry.llm.staging import share_package
from quarry.llm.token_counts import count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the test: white space of all kinds, marks, scripts, and the tokenizer's own end mark inside a text.
TEXTS = [
    None, "", " ", "\n\n", "word", " word  word\t\tword \n", "it's they'll 'S ''s", "end<|endoftext|>of <|endoftext|><|endoftext|> text", "<|endoftext|>", "<|endoftext",
    "naïve café 東京 Ελλάδα 12345 ١٢٣ ²", "a b c\u0085d\x1ce", "x" * 5000, "the " * 3000, "👩‍👩‍👧 🇫🇷!!!???", "the", "the",
]


def expected(texts):
    library = Tokenizer.from_file(FILE)
    return [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_counts_equal_the_library(spark, tmp_path):
    rows = [(i, t, "words", 7) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, words string, block int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: tuple(r) for r in queries.document_token_counts(spark, str(tmp_path)).collect()}
    assert got == {i: (i, len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(TEXTS, expected(TEXTS)))}


def test_small_blocks_give_the_same_counts(spark, small_dir):
    share_package(spark)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    texts = {r[0]: r[1] for r in docs.collect()}
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, FILE, block_bytes=1000).collect()}
    assert got == dict(zip(texts, expected(texts.values())))


def test_repeated_and_null_ids_and_no_rows(spark):
    share_package(spark)
    docs = spark.createDataFrame([(None, "a b"), (None, "a b c"), (1, "a"), (1, "a")], "doc_id string, text string")
    assert sorted((r["doc_id"] or "", r["n_tokens"]) for r in count_tokens(docs, FILE).collect()) == [("", 2), ("", 3), ("1", 1), ("1", 1)]
    assert count_tokens(docs.limit(0), FILE).collect() == []
