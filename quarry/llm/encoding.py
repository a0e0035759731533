"""Encoding texts with a public tokenizer file, looking up the parts that no token spans."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Entries kept in a Python worker's cache; at about 200 bytes each this bounds it to some 80 MB.
CACHE_PARTS = 400_000
#: Longer parts are rare and seldom come again, so they are not kept.
CACHED_LENGTH = 60
#: Texts are encoded together up to about so many bytes, which bounds the memory for it.
SLICE_BYTES = 2 << 20
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f" ?[{_LETTER}]+").fullmatch

# Kinds of characters, told by their bytes.  Those below _A_LETTER are white space.
_SPACE, _WHITE, _NEWLINE, _A_LETTER, _DIGIT, _MARK, _OTHER = range(7)
_KINDS = np.full(256, _OTHER, "u1")
for _code in range(128):
    _char = chr(_code)
    if _char.isspace():
        _KINDS[_code] = {" ": _SPACE, "\n": _NEWLINE}.get(_char, _WHITE)
    elif _char.isalnum():
        _KINDS[_code] = _DIGIT if _char.isdigit() else _A_LETTER
    elif "!" <= _char <= "~" and _char != "'":  # an apostrophe may belong to a word
        _KINDS[_code] = _MARK
_WIDE_SPACES = [c.encode() for c in map(chr, range(128, 0x3001)) if c.isspace()]


def _cuts() -> np.ndarray:
    """For three neighbours' kinds, as the digits of a base-8 number: 1 to cut before the middle one, 2 after it."""
    cuts = np.zeros(512, "u1")
    for before, here, after in np.ndindex(7, 7, 7):
        apart = before in (_A_LETTER, _DIGIT, _MARK) and here in (_A_LETTER, _DIGIT, _MARK, _NEWLINE) and before != here
        alone = before >= _A_LETTER and after >= _A_LETTER
        cuts[before * 64 + here * 8 + after] = (apart or (alone and here == _SPACE)) + 2 * (alone and here == _NEWLINE)
    return cuts


_CUTS = _cuts()
_encoders: dict[str, "CachedEncoder"] = {}


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of character that each byte of UTF-8 text belongs to."""
    kinds = _KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # À to ÿ, of which × and ÷ are no letters
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = _A_LETTER
    for first in {space[0] for space in _WIDE_SPACES}:
        lead = np.flatnonzero(data == first)
        for space in (s for s in _WIDE_SPACES if s[0] == first and len(lead)):
            at = lead[lead <= len(data) - len(space)]
            at = at[reduce(np.logical_and, [data[at + i] == byte for i, byte in enumerate(space)])]
            for i in range(len(space)):
                kinds[at + i] = _WHITE
    return kinds


class CachedEncoder:
    """Token ids of whole texts.

    Byte-level and word-level BPE split a text into words before merging.  No
    such word spans a single space between two other characters unless it
    begins with that space, nor the border between letters, digits and
    punctuation marks or a single line break.  So texts are cut there, each
    distinct part is looked up once for all of them, and the parts' ids are
    joined.  Only parts not seen before are encoded.  Plain words, most of
    these, go straight to the tokenizer's BPE model.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special_texts = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts: dict[str, bytes] = {}
        # What the model is given for each letter of a plain word, and for the space before it.
        letters = filter(re.compile(f"[{_LETTER}]").match, map(chr, range(256)))
        self.given = str.maketrans({c: self._before_model(c) for c in letters} | {" ": self._before_model(" q")[:-1]})

    def _before_model(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[-1][0]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of plain words, which the tokenizer's model can cut without the steps before it."""
        cut = self.tokenizer.model.tokenize
        return [struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens]) for tokens in (cut(w.translate(self.given)) for w in words)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, parts: list[str]) -> list[bytes]:
        """Ids of each of some distinct parts."""
        if len(self.parts) > CACHE_PARTS:
            self.parts.clear()
        found = list(map(self.parts.get, parts))
        words, others = [], []
        for i, ids in enumerate(found):
            if ids is None:
                (words if _WORD(parts[i]) else others).append(i)
        for places, encode in ((words, self._encode_words), (others, self._encode)):
            for at in range(0, len(places), 2000):
                some = places[at : at + 2000]
                for i, ids in zip(some, encode([parts[i] for i in some])):
                    found[i] = ids
                    if len(parts[i]) <= CACHED_LENGTH:
                        self.parts[parts[i]] = ids
        return found

    def _part_starts(self, texts: pa.LargeStringArray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the parts of all texts start in their joined bytes.

        Every text starts a part, so the end of the text before it only decides whether
        one white space at a text's edge is a part of its own, which its ids don't depend on.
        """
        kinds = np.pad(_kinds(data), 1, constant_values=_WHITE).astype("u2")
        cuts = _CUTS[kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:]]
        starts = (cuts & 1).astype(bool)
        starts[1:] |= cuts[:-1] > 1
        for special in self.special_texts:  # may stand for a token anywhere, so these texts stay whole
            for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                starts[offsets[i] : offsets[i + 1]] = False
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(starts)

    def token_ids(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin in it, followed by the array's length.

        A null text counts as empty.  ``end_id``, if given, closes every text.
        """
        texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, "i8")[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", "u1")[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        starts = self._part_starts(texts, data, offsets) if len(data) else np.zeros(0, "i8")
        bounds = pa.py_buffer(np.append(starts, len(data)))
        parts = pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(data)).dictionary_encode()
        found = self._ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        which, first = parts.indices.to_numpy(), np.searchsorted(starts, offsets)
        if end_id is not None:
            which = np.insert(which, first[1:], len(found))
            found.append(struct.pack("<I", end_id))
            first = first + np.arange(len(first))
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), "i8", len(found)) // 4
        n = sizes[which]
        ends = np.append(0, np.cumsum(n))
        from_ids = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], n) + np.arange(ends[-1])
        return ids[from_ids], ends[first]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit bytes."""
        ids, offsets = self.token_ids(pa.array(texts, pa.large_string()))
        return [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of whole rows that are small enough to encode the texts in ``column`` together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype="i8") // SLICE_BYTES, prepend=-1))
    for at, end in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield batch.slice(at, end - at)


def encoder(path: str) -> CachedEncoder:
    """The worker's encoder for a tokenizer file, made once per Python process."""
    if path not in _encoders:
        _encoders[path] = CachedEncoder(path)
    return _encoders[path]
