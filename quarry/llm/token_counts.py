"""Counting the tokens of texts without encoding them.

Byte-level BPE first splits a text into pre-tokens (a word with the space before
it, a run of digits, a run of marks) and then cuts each into pieces on its own.
So a text's token count is the sum over its pre-tokens, and each distinct
pre-token of the corpus needs to be cut only once.

1. Documents are read in blocks.  A block lists its distinct pre-tokens once,
   and each document's pre-tokens as places in that list with frequencies.
2. The lists of all blocks are sorted together, so that each distinct pre-token
   of the corpus is cut once and its number of pieces counted.
3. The counts are joined back to their blocks and summed per document, weighted
   by frequency.

Token ids are never gathered.  A pre-token travels once per block, not once per
document, so the commonest word is no hot key.

A null or empty text has no tokens.  Rows that repeat an id are counted apart,
and an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.staging import small_batches, staged

#: How byte-level BPE splits a text into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block is closed once its texts have so many bytes, which bounds a task's memory.
BLOCK_BYTES = 16 << 20


class PreTokens:
    """Pre-tokens of texts, and their number of pieces, under a byte-level BPE tokenizer file.

    An added token such as an end-of-text mark that occurs inside a text is a
    pre-token of its own.
    """

    def __init__(self, path: str):
        import regex

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        before, added = layout["pre_tokenizer"] or {}, layout["added_tokens"]
        if before.get("type") != "ByteLevel" or before["add_prefix_space"] or layout["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.tokenizer, self.split = Tokenizer.from_file(path), regex.compile(SPLIT).findall
        self.added = sorted((t["content"] for t in added), key=len, reverse=True)
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split

    def frequencies(self, text: str) -> Counter[str]:
        """How often each pre-token occurs in ``text``."""
        if not any(a in text for a in self.added):
            return Counter(self.split(text))
        parts = self.at_added(text)  # every other part is an added token
        return sum((Counter(self.split(p)) for p in parts[::2]), Counter(parts[1::2]))

    def pieces(self, pre_tokens: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)]


@cache
def pre_tokens(path: str) -> PreTokens:
    """The worker's splitter for a tokenizer file, made once per Python process."""
    return PreTokens(path)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed differences, their low bytes first, so that small steps take about a byte."""
    steps = np.diff(numbers.astype("<i4"), prepend=np.int32(0))
    return pa.compress(steps.view("u1").reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, length: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(data, 4 * length, "zstd"), "u1").reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view("<i4").ravel())


class Block:
    """The pre-token frequencies of some documents, with each distinct pre-token held once."""

    def __init__(self):
        self.held = 0
        self.ids: list[pa.Array] = []
        self.n_bytes, self.distinct, self.places, self.times = array("q"), array("i"), array("i"), array("i")
        self.words: dict[str, int] = {}

    def add(self, id_: pa.Array, n_bytes: int, found: Counter[str]) -> None:
        self.held += n_bytes
        self.ids.append(id_)
        self.n_bytes.append(n_bytes)
        self.distinct.append(len(found))
        self.places.extend(self.words.setdefault(word, len(self.words)) for word in found)
        self.times.extend(found.values())

    def row(self) -> pa.RecordBatch:
        """The block as one row; a document's places rise, which packs them tightly."""
        places, times = np.asarray(self.places), np.asarray(self.times)
        order = np.lexsort((places, np.repeat(np.arange(len(self.distinct)), self.distinct)))
        lists = {"ids": pa.concat_arrays(self.ids), "n_bytes": pa.array(self.n_bytes, pa.int64()), "distinct": pa.array(self.distinct, pa.int32()), "words": pa.array(self.words, pa.string())}
        columns = {name: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for name, c in lists.items()}
        return pa.RecordBatch.from_pydict(columns | {"places": pa.array([_packed(places[order])]), "times": pa.array([_packed(times[order])])})


def _blocks(docs: DataFrame, tokenizer_path: str, block_bytes: int) -> DataFrame:
    """Blocks of documents: their ``ids`` and ``n_bytes``, the block's distinct ``words``, and for each document
    ``distinct`` many of the packed ``places`` (in ``words``) and ``times`` (frequencies)."""
    schema = T.StructType([T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)), *T._parse_datatype_string("n_bytes array<long>, distinct array<int>, words array<string>, places binary, times binary").fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, block = pre_tokens(tokenizer_path).frequencies, Block()
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_pylist()
            for row, (size, text) in enumerate(zip(sizes, batch.column("text"))):
                block.add(batch.column("id").slice(row, 1), size, count(text.as_py()))
                if block.held >= block_bytes:
                    yield block.row()
                    block = Block()
        if block.ids:
            yield block.row()

    return docs.mapInArrow(read, schema)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without any tokens added around the text."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    with small_batches(spark):
        blocks = staged(_blocks(texts, tokenizer_path, block_bytes).withColumn("block", F.monotonically_increasing_id()), "pre-tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            pieces = np.array(pre_tokens(tokenizer_path).pieces(words.dictionary.to_pylist()), "i4")
            yield pa.RecordBatch.from_pydict({"block": batch.column("block"), "place": batch.column("place"), "pieces": pa.array(pieces[words.indices.to_numpy()])})

    # Sorting brings equal pre-tokens together, so each is cut once.
    words = blocks.select("block", F.posexplode("words").alias("place", "word")).repartition("word").sortWithinPartitions("word")
    pieces = words.mapInArrow(count, "block long, place int, pieces int")
    pieces = staged(pieces.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "pieces"))).alias("found")).select("block", "found.pieces"), "pieces")

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *T._parse_datatype_string("n_bytes long, n_tokens long").fields])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n_bytes, distinct, pieces = (batch.column(c)[row].values for c in ("ids", "n_bytes", "distinct", "pieces"))
                ends = np.cumsum(distinct.to_numpy())
                tokens = np.zeros(ends[-1] + 1, "i8")
                if ends[-1]:
                    places, times = (_unpacked(batch.column(c)[row].as_py(), int(ends[-1])) for c in ("places", "times"))
                    np.cumsum(pieces.to_numpy()[places] * times, out=tokens[1:])
                yield pa.RecordBatch.from_arrays([ids, n_bytes, pa.array(np.diff(tokens[ends], prepend=0))], names=schema.names)

    # A row is a whole block, so Python workers get them one by one.
    with small_batches(spark, 1):
        return staged(blocks.drop("words").join(pieces, "block", "left").mapInArrow(total, schema), "token-counts")
