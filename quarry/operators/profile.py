"""Profiling raw records: field frequencies, JSON type labels, inferred spec types.

Records are raw JSON lines with ``snapshot_partition``, ``path`` and
``line_no`` (read order is partition name, then path, then line number).
Each line is parsed into ``map<string, variant>``, which keeps every top-level
key with its JSON type, and exploded to one row per key; of a key repeated in
a record the last value counts.  Numbers are parsed as text, so they are
labelled and shown as written.  The profiles are grouped aggregations over
those rows: a partial aggregate per task and one small shuffle on the key
name, so only one row per field reaches the result however many records are
profiled.

Type labels: ``null``, ``bool``, ``int`` (a number written without fraction
or exponent), ``float`` (other numbers), ``str``, ``dict``, ``list[empty]``,
and for a non-empty list the labels of its first five elements:
``list[L]`` when they agree, else ``list[mixed:A,B,...]`` with the distinct
labels sorted.  Nested lists are labelled the same way at every depth.

Inference ignores nulls: nothing left gives ``str``; any list or dict gives
``json``; only bool gives ``bool``; only int gives ``int``; int and float give
``float``; any other mix gives ``str``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.catalog import Spec, spec_name_for
from quarry.functions.jsontext import NUMBER_MARK, numbers_as_text, numbers_restored, truncate_example

# Elements of a list that decide its label.
LIST_HEAD = 5
# The field that always gets its own group and the json type in generated specs.
SPECIAL_FIELDS = ("abstract_inverted_index",)
GROUP_ORDER = ("scalar", "object", "array", "special")

ORDER = ("snapshot_partition", "path", "line_no")


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
    return F.get(F.transform(F.array(value), body), 0)


def _number_label(text: Column) -> Column:
    return F.when(text.rlike("[.eE]"), F.lit("float")).otherwise(F.lit("int"))


def _scalar_label(v: Column) -> Column:
    """Label of a variant that is neither null, object nor array; numbers come as marked text."""
    text = F.try_variant_get(v, "$", "string")
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.lit("bool")).when(text.startswith(NUMBER_MARK), _number_label(text)).otherwise(F.lit("str"))


def _list_label(labels: Column) -> Column:
    """Label of a list from the labels of its first elements."""
    return _let(
        F.array_sort(F.array_distinct(labels)),
        lambda head: F.when(F.size(head) == 0, F.lit("list[empty]")).when(F.size(head) == 1, F.concat(F.lit("list["), F.get(head, 0), F.lit("]"))).otherwise(
            F.concat(F.lit("list[mixed:"), F.array_join(head, ","), F.lit("]"))
        ),
    )


def _nested_list_label(text: Column) -> Column:
    """Label of a list from its JSON text, however deep lists nest in it.

    The text is reduced to brackets and scalars and read from left to right.
    ``open`` holds, for each list not yet closed, the labels of its first
    elements; a closing bracket turns the innermost into an element of the next.
    Objects are only counted, not looked into.
    """
    plain = F.regexp_replace(F.replace(text, F.lit("\\u0002"), F.lit("#")), r"\\.", "")
    tokens = F.regexp_extract_all(plain, F.lit(r'"[^"]*+"|[\[\]{}]|[a-z]++'), F.lit(0))
    none = F.array().cast("array<string>")

    def state(objects: Column, lists: Column) -> Column:
        return F.struct(objects.cast("int").alias("objects"), lists.alias("open"))

    def put(lists: Column, label: Column) -> Column:
        """``label`` added to the innermost list, unless that has enough to be labelled."""
        last = F.element_at(lists, -1)
        return F.when(F.size(last) >= LIST_HEAD, lists).otherwise(F.concat(F.slice(lists, 1, F.size(lists) - 1), F.array(F.array_append(last, label))))

    def read(s: Column, token: Column) -> Column:
        objects, lists = s["objects"], s["open"]
        scalar = (
            F.when(token.startswith('"#'), _number_label(token)).when(token.startswith('"'), F.lit("str")).when(token == "null", F.lit("null")).otherwise(F.lit("bool"))
        )
        return (
            F.when(token == "{", state(objects + 1, lists))
            .when(token == "}", state(objects - 1, F.when(objects == 1, put(lists, F.lit("dict"))).otherwise(lists)))
            .when(objects > 0, s)
            .when(token == "[", state(objects, F.array_append(lists, none)))
            .when(token == "]", state(objects, put(F.slice(lists, 1, F.size(lists) - 1), _list_label(F.element_at(lists, -1)))))
            .otherwise(state(objects, put(lists, scalar)))
        )

    return F.aggregate(tokens, state(F.lit(0), F.array(none)), read, lambda s: F.get(F.get(s["open"], 0), 0))


def json_label(v: Column) -> Column:
    """The type label of a variant value (see the module docstring).

    Objects and arrays are recognised by shallow casts, so a large nested
    value is never walked just to be labelled.  Only lists inside lists are
    read as a whole.
    """

    def label(value: Column, listed) -> Column:
        items = F.try_variant_get(value, "$", "array<variant>")
        return (
            F.when(F.is_variant_null(value), F.lit("null"))
            .when(F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), F.lit("dict"))
            .when(items.isNotNull(), listed(value, items))
            .otherwise(_scalar_label(value))
        )

    def inner(value: Column, items: Column) -> Column:
        return _nested_list_label(F.to_json(value))

    return label(v, lambda _, items: _list_label(F.transform(F.slice(items, 1, LIST_HEAD), lambda e: label(e, inner))))


def _last_of_each_key(entries: Column) -> Column:
    """Map entries without those whose key comes again later."""
    keys = F.transform(entries, lambda e: e["key"])
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    )


def key_values(records: DataFrame, *, carry: tuple[str, ...] = ORDER, with_text: bool = False) -> DataFrame:
    """One row per record and top-level key: ``carry`` columns, ``field`` and ``value`` (variant, numbers as marked text).

    ``with_text`` adds ``text``: a string as is, a number as written, other values as JSON with keys in their order.
    """
    present = [c for c in carry if c in records.columns]
    line = records.select(*present, numbers_as_text(F.col("line")).alias("__line"))
    entries = F.map_entries(F.from_json("__line", "map<string,variant>"))
    if with_text:
        texts = F.map_values(F.from_json("__line", "map<string,string>"))
        entries = F.zip_with(entries, texts, lambda e, text: F.struct(e["key"].alias("key"), e["value"].alias("value"), text.alias("text")))
    # A column of their own, so that looking for repeated keys does not parse the line again.
    parsed = line.select(*present, entries.alias("__entries"))
    rows = parsed.select(*present, F.inline(_last_of_each_key(F.col("__entries")))).withColumnRenamed("key", "field")
    return rows.withColumn("text", numbers_restored(F.col("text"))) if with_text else rows


def labelled(records: DataFrame, *, carry: tuple[str, ...] = ORDER) -> DataFrame:
    """:func:`key_values` with ``is_null`` and ``label`` in place of the value."""
    kv = key_values(records, carry=carry)
    return kv.select(
        *[c for c in kv.columns if c != "value"],
        F.is_variant_null(F.col("value")).alias("is_null"),
        json_label(F.col("value")).alias("label"),
    )


def inferred_type(labels: Column) -> Column:
    """Spec type from the array of non-null labels seen for one field."""
    has_nested = F.exists(labels, lambda x: (x == "dict") | x.startswith("list"))

    def only(allowed: list[str]) -> Column:
        return F.forall(labels, lambda x: x.isin(*allowed))

    return (
        F.when(F.size(labels) == 0, F.lit("str"))
        .when(has_nested, F.lit("json"))
        .when(only(["bool"]), F.lit("bool"))
        .when(only(["int"]), F.lit("int"))
        .when(only(["int", "float"]), F.lit("float"))
        .otherwise(F.lit("str"))
    )


def _label_set(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per group: the distinct non-null labels (a handful of values per field)."""
    return rows.where(F.col("label") != "null").groupBy(*group).agg(
        F.collect_set("label").alias("labels")
    )


def field_types(records: DataFrame, group: tuple[str, ...] = ("field",)) -> DataFrame:
    """One inferred spec type per ``group`` (default: per top-level key)."""
    rows = labelled(records)
    fields = rows.select(*group).distinct()
    sets = _label_set(rows, list(group))
    return fields.join(sets, list(group), "left").select(
        *group, inferred_type(F.coalesce(F.col("labels"), F.array().cast("array<string>"))).alias("inferred_type")
    )


def field_profile(records: DataFrame, width: int = 120) -> DataFrame:
    """Per top-level key: records having it (null included), null count and the
    first non-null value in read order, cut to ``width`` characters.

    One scan: the aggregation carries each field's first value, already cut,
    behind its place in read order.
    """
    rows = key_values(records, with_text=True)
    first = F.struct(*[F.col(c) for c in ORDER if c in rows.columns], truncate_example(F.col("text"), width).alias("example"))
    is_null = F.is_variant_null(F.col("value"))
    return (
        rows.select("field", is_null.alias("is_null"), F.when(~is_null, first).alias("first"))
        .groupBy("field")
        .agg(F.count("*").alias("frequency"), F.count_if("is_null").alias("null_count"), F.min("first")["example"].alias("example"))
        .orderBy("field")
    )


def type_histogram(records: DataFrame) -> DataFrame:
    """Records per key and type label, most frequent first within a field."""
    return (
        labelled(records)
        .groupBy("field", F.col("label").alias("type"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"))
        .orderBy("field", F.desc("records"), "type")
    )


def observed_fields(records: DataFrame) -> DataFrame:
    """Top-level keys present in any record, with their inferred type."""
    return field_types(records)


def spec_fields(spec: Spec) -> list[tuple[str, str | None]]:
    return list(spec.fields)


def schema_diff(observed: DataFrame, spec: Spec) -> DataFrame:
    """Fields only in the data, only in the spec, or in both, compared by name."""
    spark = observed.sparkSession
    declared = spark.createDataFrame(spec_fields(spec), "field string, declared_type string")
    joined = observed.join(declared, "field", "full")
    status = (
        F.when(F.col("declared_type").isNull() & ~F.col("field").isin(spec.names), F.lit("data_only"))
        .when(F.col("inferred_type").isNull(), F.lit("spec_only"))
        .otherwise(F.lit("both"))
    )
    return joined.select("field", status.alias("status"), "declared_type", "inferred_type")


def schema_coverage(observed: DataFrame, specs: list[Spec]) -> DataFrame:
    """Per spec: field counts in data and spec, overlap, and coverage percent of
    the observed fields."""
    spark = observed.sparkSession
    rows = [(s.name, f) for s in specs for f in dict.fromkeys(s.names)]
    declared = spark.createDataFrame(rows, "spec_name string, field string")
    n_data = observed.count()
    seen = observed.select("field", F.lit(True).alias("__seen"))
    per_spec = declared.join(seen, "field", "left").groupBy("spec_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("fields_in_spec"),
        F.count_if(F.col("__seen").isNotNull()).cast("bigint").alias("in_both"),
    )
    return per_spec.select(
        "spec_name",
        F.lit(n_data).cast("bigint").alias("fields_in_data"),
        "fields_in_spec",
        "in_both",
        (F.lit(n_data) - F.col("in_both")).cast("bigint").alias("data_only"),
        (F.col("fields_in_spec") - F.col("in_both")).cast("bigint").alias("spec_only"),
        F.when(F.lit(n_data) > 0, F.col("in_both") / F.lit(n_data) * 100.0).otherwise(F.lit(0.0)).alias("coverage_pct"),
    )


def candidate_partitions(partition_lines: DataFrame) -> DataFrame:
    """Partitions holding at least one line, with their line counts."""
    return partition_lines.groupBy("snapshot_partition").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def latest_partition(partition_lines: DataFrame) -> DataFrame:
    """The greatest partition name holding records, and its line count."""
    return candidate_partitions(partition_lines).orderBy(F.desc("snapshot_partition")).limit(1)


def first_lines(partition_lines: DataFrame, partition: str, n: int) -> DataFrame:
    """The first ``n`` lines of one partition by path and line number (a top-n, not a sort)."""
    rows = partition_lines.where(F.col("snapshot_partition") == partition)
    if n <= 0:
        return rows.limit(0)
    return rows.orderBy("path", "line_no").limit(n)


def sample_quotas(partitions: list[str], budget: int) -> list[tuple[str, int]]:
    """Split a sample budget: the latest partition takes ``budget // 2``; up to
    three earliest others share the rest equally; unused quota is not passed on."""
    if not partitions:
        return []
    ordered = sorted(partitions)
    latest, others = ordered[-1], ordered[:-1][:3]
    share = (budget - budget // 2) // max(len(others), 1)
    return [(latest, budget // 2)] + [(p, share) for p in others]


def sample_early_late(partition_lines: DataFrame, partitions: list[str], budget: int = 1000) -> DataFrame:
    """The profiling sample: first lines of the latest and up to three earliest partitions."""
    parts = [
        first_lines(partition_lines, p, q).select("snapshot_partition", "path", "line_no", "line")
        for p, q in sample_quotas(partitions, budget)
    ]
    if not parts:
        return partition_lines.select("snapshot_partition", "path", "line_no", "line").limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def generate_spec_rows(sample: DataFrame, entity: str = "works") -> DataFrame:
    """A proposed ingest spec from a sample: ``(spec_name, position, field, type, grp)``.

    Groups are scalar, object (json fields never seen as a list), array (json
    fields seen as a list) and special (the abstract index, always json);
    fields are alphabetical within a group.
    """
    rows = labelled(sample)
    per_field = rows.groupBy("field").agg(
        F.collect_set(F.when(F.col("label") != "null", F.col("label"))).alias("labels"),
        F.bool_or(F.col("label").startswith("list")).alias("seen_list"),
    )
    typ = inferred_type(F.col("labels"))
    special = F.col("field").isin(*SPECIAL_FIELDS)
    grp = (
        F.when(special, F.lit("special"))
        .when((typ == "json") & F.col("seen_list"), F.lit("array"))
        .when(typ == "json", F.lit("object"))
        .otherwise(F.lit("scalar"))
    )
    typed = per_field.select("field", F.when(special, F.lit("json")).otherwise(typ).alias("type"), grp.alias("grp"))
    rank = F.array_position(F.array(*[F.lit(g) for g in GROUP_ORDER]), F.col("grp"))
    w = Window.orderBy(rank, F.col("field"))
    return typed.select(
        F.lit(spec_name_for(entity)).alias("spec_name"),
        F.row_number().over(w).cast("bigint").alias("position"),
        "field",
        "type",
        "grp",
    )


def drift_by_partition(records: DataFrame) -> DataFrame:
    """Per key: first and last partition holding it, partitions holding it, all
    partitions with records, and records holding it."""
    total = records.select("snapshot_partition").distinct().count()
    kv = key_values(records)
    return kv.groupBy("field").agg(
        F.min("snapshot_partition").alias("first_partition"),
        F.max("snapshot_partition").alias("last_partition"),
        F.count_distinct("snapshot_partition").cast("bigint").alias("partitions_present"),
        F.lit(total).cast("bigint").alias("partitions_total"),
        F.count(F.lit(1)).cast("bigint").alias("records_present"),
    )


def profile_with_types(records: DataFrame, width: int = 120) -> DataFrame:
    """:func:`field_profile` plus ``types`` (``label(count)`` most frequent
    first, ties by label) and ``inferred_type``."""
    rows = labelled(records)
    counts = rows.groupBy("field", "label").agg(F.count(F.lit(1)).alias("n"))
    listed = counts.groupBy("field").agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("label").alias("label"), F.col("n").alias("n")))
        ).alias("hist"),
        F.collect_set(F.when(F.col("label") != "null", F.col("label"))).alias("labels"),
    )
    types = F.array_join(
        F.transform(F.col("hist"), lambda h: F.concat(h["label"], F.lit("("), h["n"].cast("string"), F.lit(")"))), ", "
    )
    summary = listed.select("field", types.alias("types"), inferred_type(F.col("labels")).alias("inferred_type"))
    return field_profile(records, width).join(summary, "field").select(
        "field", "frequency", "null_count", "example", "types", "inferred_type"
    ).orderBy("field")
