"""Finding secrets: keywords first, patterns only where a keyword hit, then checksums.

An Aho-Corasick automaton reads each text once and reports where a pattern
could begin; regular expressions are tried only there.  Token formats that
carry a checksum are reported only when it is right.  Long hexadecimal runs
have no keyword, so the automaton finds them in a copy of the text in which
every hexadecimal digit reads ``#``.

Null and empty texts have no secrets.  All positions are code points of the
text, ends exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which secrets starting at one place are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

_ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
_CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_HEX_RUN = "#" * 32
_KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "github"),
    "npm_": "npm",
}
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_HEX_AS_HASH = bytes(35 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _automaton(words: dict[str, str]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, kind in words.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def checksum62(body: bytes) -> bytes:
    """The six base-62 digits of a body's CRC-32 that end a checked token."""
    value, digits = zlib.crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits.encode()


def _match(kind: str, raw: bytes, at: int) -> tuple[int, bool] | None:
    """End of the pattern anchored at ``at`` and whether it holds a secret; None without a match."""
    if kind == "assign":
        m = _ASSIGN.match(raw, at)
        return m and (m.end(), len(m[1]) >= 8)
    if kind == "access":
        m = _ACCESS.match(raw, at)
        return m and (m.end(), m.end() - at >= 16)
    if kind == "hex":
        return _HEX.match(raw, at).end(), True
    m = _CHECKED.match(raw, at)
    return m and (m.end(), checksum62(m[1]) == m[2])


class Scanner:
    """The two automata, built once per task."""

    def __init__(self):
        self.keywords, self.runs = _automaton(_KEYWORDS), _automaton({_HEX_RUN: "hex"})

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, index of the kind, end)`` of every secret, sorted."""
        raw = text.encode("utf-8", "surrogatepass")
        hits = [(end + 1 - size, kind) for end, (size, kind) in self.keywords.iter(raw.translate(_LOWER).decode("latin-1"))]
        if b"#" * 32 in (runs := raw.translate(_HEX_AS_HASH)):
            hits += [(end + 1 - size, kind) for end, (size, kind) in self.runs.iter(runs.decode("latin-1"))]
        if not hits:
            return []
        found, done = [], dict.fromkeys(KINDS, 0)
        for start, kind in sorted(hits):
            if start >= done[kind] and (match := _match(kind, raw, start)):
                done[kind] = match[0]
                if match[1]:
                    found.append((start, KINDS.index(kind), match[0]))
        if len(raw) == len(text):
            return found
        # Bytes to code points, walking the text once.
        places, point, last = {}, 0, 0
        for at in sorted({x for start, _, end in found for x in (start, end)}):
            point += len(raw[last:at].decode("utf-8", "surrogatepass"))
            places[at], last = point, at
        return sorted((places[start], kind, places[end]) for start, kind, end in found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` by start, then kind."""
    secrets = T.ArrayType(T._parse_datatype_string("kind string, start int, end int"))
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("secrets", secrets)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scanner.scan(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
