"""Cached encoding against the tokenizer's own on texts made up of odd neighbours."""

import os
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm.encoding import CachedEncoder, text_slices

BITS = ["it", "É", "s", "'s", "'", "'re", "-", "...", "\n", "\n\n", " ", "  ", "\t", "7", "42", "é", "́", "̸", "=", "<", "漢字", "Σ", "ς", "ß", " ", "\u0085", "\x1c", "​", "🙂", "_", "<|endoftext|>", "DON'T", "\r\n"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_ids_equal_those_of_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    draw = random.Random(3)
    texts = ["", *["".join(draw.choices(BITS, weights=[3] * 10 + [9] + [1] * (len(BITS) - 11), k=draw.randint(1, 30))) for _ in range(5000)]]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    for text, got, whole in zip(texts, CachedEncoder(path).encode(texts), expected, strict=True):
        assert got == struct.pack(f"<{len(whole.ids)}I", *whole.ids), repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_skip_the_steps_before_the_model(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    text = "Straße ÉCOLE señor Ÿ naïve Unseenword " + " ".join(chr(c) + "q" for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    cached = CachedEncoder(path)
    sent = []
    monkeypatch.setattr(cached, "_encode", lambda texts: sent.extend(texts) or CachedEncoder._encode(cached, texts))
    assert cached.encode([text]) == [struct.pack(f"<{len(whole)}I", *whole)]
    assert sent == ["Ÿ"] or sent == [" Ÿ"]  # not a Latin-1 letter


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_numbers_and_marks_beside_a_word_do_not_make_it_new(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [f"see room{n}, (room{n})  room-{n}\n{n}room" for n in range(100, 200)]
    cached = CachedEncoder(path)
    sent = []
    monkeypatch.setattr(cached, "_encode", lambda parts: sent.extend(parts) or CachedEncoder._encode(cached, parts))
    whole = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert cached.encode(texts) == [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in whole]
    assert len(sent) == len(set(sent)) and not any("room" in part and "  " not in part for part in sent)


def test_ids_of_a_slice_with_nulls_and_end_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["left out", None, "one two", "", " ", "a<|endoftext|>b", None]
    ids, starts = CachedEncoder(path).token_ids(pa.array(texts)[1:], end_id=2)
    encode = Tokenizer.from_file(path).encode
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == [encode(t or "", add_special_tokens=False).ids + [2] for t in texts[1:]]


def test_slices_hold_every_row_once_and_few_bytes(monkeypatch):
    monkeypatch.setattr("quarry.llm.encoding.SLICE_BYTES", 10)
    texts = [None, "a" * 4, "b" * 25, "", "c" * 3, "d" * 9, None]
    slices = [part.column(0).to_pylist() for part in text_slices(pa.RecordBatch.from_pydict({"text": texts}), 0)]
    assert sum(slices, []) == texts and all(sum(len(t or "") for t in part[1:]) < 10 for part in slices)
    assert list(text_slices(pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())}), 0)) == []
