"""Jobs over a folder's ``documents`` or ``embeddings`` table that report what each corpus operator decided.

Each takes ``(spark, data_dir)``, applies one operator to the whole table and
returns one row per document (per piece, for packing) with digests of its output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates, language, mixing, near_duplicates, packing, personal_data, repeated_passages, secret_scan, spot_signatures, token_counts, token_files, vector_codes, whitening
from quarry.llm.next_document import with_next
from quarry.llm.staging import scratch_dir, share_package, staged


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from each document, beside its source's size and target."""
    mixed = mixing.mix(_documents(spark, data_dir))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document: counts per kind and a digest of the exact matches, and all spans."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    certain = F.filter("spans", lambda s: s["certain"])
    counts = [_count(certain, "kind_no", n).alias(f"n_{kind}") for n, kind in enumerate(personal_data.KINDS, 1)]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _count(spans: Column, field: str, value) -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document, named by its smallest id, and the size of the class."""
    return near_duplicates.near_duplicate_classes(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by profiles learned from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = language.identify(docs, language.learn_profiles(docs.where(~held_out)))
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes when the corpus is packed into sequences of 2048 tokens."""
    pieces = packing.token_pieces(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"), end_id=0)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document: counts per kind and a digest of the base kinds, and all spans."""
    found = secret_scan.find_secrets(_documents(spark, data_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [_count(F.col("secrets"), "kind", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the corpus's token files, read back from them."""
    path = f"{scratch_dir(spark, 'token-files')}/documents"
    token_files.write_token_files(_documents(spark, data_dir), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    stored = token_files.token_starts(token_files.checksums(token_files.read_token_files(spark, path)))
    return stored.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages of the corpus, and a digest of the rest."""
    return repeated_passages.remove_repeated_passages(_documents(spark, data_dir)).drop("kept")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates.duplicate_groups(_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of a copy whose second half is replaced by the next document's start.

    The likeness to the edited copy and to the next document show how far the
    fingerprint tells edits from other texts.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, data_dir).select("doc_id", text.alias("text"))
    docs = with_next(docs.withColumn("spots", spot_signatures.spot_signatures(F.col("text"))), ["text", "spots"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half), F.substring(F.col("next_text"), F.lit(1), half))
    docs = docs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "spots", "next_spots")
    docs = docs.withColumn("edited_spots", spot_signatures.spot_signatures(F.col("edited")))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.fingerprint(F.col("spots")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        spot_signatures.likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def vector_codes_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code of eight entries, how far it lies from the vector, and the same error summed over its label."""
    share_package(spark)
    codes, codebooks = vector_codes.compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"), keep=("label",))
    codes = staged(codes.select("kept.vec_id", "kept.label", "code", "error"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of each embedding, with the share of variance each explains."""
    share_package(spark)
    whole = whitening.whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    fitted, error = whitening.fit_whitening(whole)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(v / fitted.total)) for v in fitted.values))
    rows = whitening.whiten(whole, fitted).select("kept.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it is over ``limit`` tokens."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"))
    return counts.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
