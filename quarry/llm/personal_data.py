"""Finding personal data by weak supervision, with Spark SQL functions only.

Patterns for e-mail addresses, IP addresses, payment cards and phone numbers
give certain spans, which are always reported.  Looser patterns add candidates
such as ``name (at) host (dot) com`` or a national phone number.  Simple
labelers vote on every span: its form, a gazetteer of endings and prefixes,
cue words before it and clean borders around it.  Expectation-maximisation
over the vote patterns estimates how far each labeler can be trusted.  The
resulting soft labels train a naive Bayes classifier over finer features of
the span, and the candidates it accepts are added.

Only counts per vote pattern and per feature value reach the driver: a few
hundred numbers for any corpus.  Null and empty texts have no spans.
Positions are code points, ends exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged

#: Kinds in the order in which spans starting at one place are listed.
KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep matching linear and free of recursion on very long texts.
_LOCAL = "A-Za-z0-9._%+-"
_PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole chain of digits with single blanks or hyphens between them, 12 to 19 digits long.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_LOOSE = (
    r"(?<![\w.+-])[\w.+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?[(\[]dot[)\]] ?[A-Za-z]{2,24}|\.[A-Za-z]{2,24})(?!\w)"
    r"|(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
)
#: What any match of a pattern contains; cheaper to look for than the pattern.
_NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]+\.", "card": r"[0-9][0-9 -]{10}", "phone": r"\+[0-9]", "loose": r"at[)\]]|[0-9]{3}[ .-][0-9]{4}"}
_MARK, _OTHER = "\u0001", "\u0002"
_SPANS = "array<struct<start:int,end:int,value:string>>"
#: Labelers: cue words before a span, and endings or prefixes known for a kind.
_CUES = {"email": r"mail|contact|write|reach", "ip": r"\bip\b|server|host|address|login", "card": r"card|visa|credit|pay|account", "phone": r"tel|phone|call|fax|mobile|contact"}
_GAZETTEER = {"email": r"(?i)(com|org|net|edu|gov|io|de|fr|es|uk|eu)$", "ip": r"^(?!0|127\.|255\.)", "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)", "phone": r"^(\+|\(?[2-9])"}


def _matches(text: Column, pattern: str, needs: str) -> Column:
    """Leftmost non-overlapping matches of a pattern with their positions; ``needs`` occurs in every match."""
    pieces = F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}")), _MARK)  # between, match, between, ...
    state = f"struct<at:int,inside:boolean,found:{_SPANS}>"

    def step(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.length(piece)
        found = F.concat(seen["found"], F.array(F.struct(seen["at"].alias("start"), end.alias("end"), piece.alias("value"))))
        return F.struct(end.alias("at"), (~seen["inside"]).alias("inside"), F.when(seen["inside"], found).otherwise(seen["found"]).alias("found")).cast(state)

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(_SPANS).alias("found")).cast(state)
    possible = text.contains(needs) if len(needs) == 1 else text.rlike(needs)
    return F.when(possible, F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(F.array().cast(_SPANS))


def _passes_luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)

    def worth(place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")
    if kind == "card":
        return _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _exact(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, _PATTERNS[kind], _NEEDS[kind]), lambda span: _holds(kind, span["value"]))


def _votes(text: Column, kind: Column, patterns: dict[str, str]) -> Column:
    """1 where the text matches its kind's pattern."""
    return F.coalesce(*[F.when(kind == name, text.rlike(pattern).cast("int")) for name, pattern in patterns.items()])


def _border(char: Column) -> Column:
    return F.when(char == "", "none").when(char.rlike(r"\s"), "blank").when(char.rlike(r"[\p{L}\p{N}_]"), "word").otherwise("mark")


def _described(text: Column, spans: Column, kind: Column, certain: bool) -> Column:
    """Spans with their kind, the labelers' votes and the classifier's features."""

    def describe(s: Column) -> Column:
        k = kind if kind is not None else F.when(s["value"].contains("at"), "email").otherwise("phone")
        before = F.lower(F.substring(text, F.greatest(s["start"] - 39, F.lit(1)), F.least(s["start"], F.lit(40))))
        left, right = F.substring(before, -1, 1), F.substring(text, s["end"] + 1, F.lit(1))
        cue, known = _votes(before, k, _CUES), _votes(s["value"], k, _GAZETTEER)
        clean = ((_border(left) != "word") & (_border(right) != "word")).cast("int")
        votes = F.concat(F.lit("1" if certain else "0"), cue.cast("string"), known.cast("string"), clean.cast("string"))
        features = F.array(
            F.concat(F.lit("cue"), cue.cast("string")),
            F.concat(F.lit("known"), known.cast("string")),
            F.concat(F.lit("left"), _border(left)),
            F.concat(F.lit("right"), _border(right)),
            F.concat(F.lit("length"), F.least(F.floor((s["end"] - s["start"]) / 6), F.lit(6)).cast("string")),
            F.concat(F.lit("digits"), F.least(F.floor(F.length(F.regexp_replace(s["value"], "[^0-9]", "")) / 4), F.lit(5)).cast("string")),
        )
        return F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), k).cast("int").alias("kind_no"), s["end"].alias("end"), F.lit(certain).alias("certain"), votes.alias("votes"), features.alias("features"))

    return F.transform(spans, describe)


def estimate_reliabilities(patterns: dict[tuple[int, str], int], rounds: int = 50) -> dict[tuple[int, str], float]:
    """The probability that a span with given votes is personal data, per (kind, votes).

    Each labeler has a rate of voting for true spans and one for others.
    Starting from the share of votes, expectation-maximisation alternates
    between the spans' probabilities and the labelers' rates.
    """
    belief = {p: (sum(map(int, p[1])) + 0.5) / (len(p[1]) + 1) for p in patterns}
    for _ in range(rounds):
        true = sum(n * belief[p] for p, n in patterns.items())
        false = sum(patterns.values()) - true
        width = len(next(iter(patterns))[1]) if patterns else 0
        hit = [(sum(n * belief[p] for p, n in patterns.items() if p[1][i] == "1") + 1) / (true + 2) for i in range(width)]
        alarm = [(sum(n * (1 - belief[p]) for p, n in patterns.items() if p[1][i] == "1") + 1) / (false + 2) for i in range(width)]
        for p in patterns:
            odds = math.log((true + 1) / (false + 1))
            for i, vote in enumerate(p[1]):
                odds += math.log(hit[i] / alarm[i]) if vote == "1" else math.log((1 - hit[i]) / (1 - alarm[i]))
            belief[p] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return belief


def train_classifier(spans: DataFrame) -> Callable[[Column], Column]:
    """A function from a span's features to its log odds, trained on all ``spans``."""
    patterns = {(r["kind_no"], r["votes"]): r["count"] for r in spans.groupBy("kind_no", "votes").count().collect()}
    if not patterns:
        return lambda features: F.lit(-1.0)
    belief = estimate_reliabilities(patterns)
    table = F.create_map(*[x for (kind, votes), b in belief.items() for x in (F.lit(f"{kind}:{votes}"), F.lit(b))])
    labelled = spans.withColumn("belief", F.element_at(table, F.concat_ws(":", F.col("kind_no").cast("string"), "votes")))
    sums = labelled.select("belief", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("belief").alias("true"), F.sum(1 - F.col("belief")).alias("false")).collect()
    true = sum(n * belief[p] for p, n in patterns.items())
    false = sum(patterns.values()) - true
    weights = {r["feature"]: math.log((r["true"] + 1) / (true + 2)) - math.log((r["false"] + 1) / (false + 2)) for r in sums}
    weight_of = F.create_map(*[x for f, w in weights.items() for x in (F.lit(f), F.lit(w))])
    prior = math.log((true + 1) / (false + 1))
    return lambda features: F.aggregate(features, F.lit(prior), lambda total, f: total + F.coalesce(F.element_at(weight_of, f), F.lit(0.0)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``(start, kind_no, end, certain)`` in that order.

    ``kind_no`` counts :data:`KINDS` from 1.  ``certain`` spans come from the
    exact patterns; the others were accepted by the classifier and overlap none of them.
    """
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit(_MARK), F.lit(_OTHER))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    found = [_described(F.col("text"), _exact(F.col("text"), kind), F.lit(kind), True) for kind in KINDS]
    loose = _described(F.col("text"), _matches(F.col("text"), _LOOSE, _NEEDS["loose"]), None, False)
    rows = staged(rows.select("doc_id", F.concat(*found).alias("certain"), loose.alias("loose")), "personal-data")
    apart = F.filter("loose", lambda c: ~F.exists("certain", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    rows = rows.select("doc_id", F.concat("certain", apart).alias("spans"))
    log_odds = train_classifier(rows.select(F.inline("spans")))
    kept = F.filter("spans", lambda s: s["certain"] | (log_odds(s["features"]) > 0))
    fields = ("start", "kind_no", "end", "certain")
    return rows.select("doc_id", F.sort_array(F.transform(kept, lambda s: F.struct(*[s[f].alias(f) for f in fields]))).alias("spans"))
