"""Ingest specs: ordered ``field -> type`` declarations and their validation.

A spec lists the top-level keys of one entity's records, in output column
order, each with one of five types:

* ``str``   -> ``StringType``
* ``int``   -> ``LongType``
* ``float`` -> ``DoubleType``
* ``bool``  -> ``BooleanType``
* ``json``  -> ``StringType`` holding the value as JSON text

Specs are data.  They live in a table of ``(spec_name, position, field, type)``
rows, so a team can add or change an entity without touching code; the entity
spec is conventionally named ``upper(entity) + "_SCHEMA"``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The five declared types, as written in spec files.
SPEC_TYPES = ("str", "int", "float", "bool", "json")
SCALAR_TYPES = ("str", "int", "float", "bool")

# A field name must be a plain identifier.
FIELD_NAME_PATTERN = r"[a-zA-Z_][a-zA-Z0-9_]*"
_FIELD_NAME_RE = re.compile(rf"^{FIELD_NAME_PATTERN}$")

_SPARK_TYPES: dict[str, DataType] = {
    "str": StringType(),
    "int": LongType(),
    "float": DoubleType(),
    "bool": BooleanType(),
    "json": StringType(),
}


class SpecError(ValueError):
    """A spec names a field or type that ingest cannot handle."""


@dataclass(frozen=True)
class Spec:
    """An ordered ingest spec."""

    name: str
    fields: tuple[tuple[str, str | None], ...]

    @property
    def names(self) -> list[str]:
        return [f for f, _ in self.fields]

    def type_of(self, field: str) -> str | None:
        return dict(self.fields)[field]

    def names_of(self, *types: str) -> list[str]:
        return [f for f, t in self.fields if t in types]

    def struct(self) -> StructType:
        """The typed output schema, in spec order."""
        validate(self)
        return StructType([StructField(f, _SPARK_TYPES[t], True) for f, t in self.fields])

    @classmethod
    def of(cls, name: str, fields: Mapping[str, str] | Iterable[tuple[str, str]]) -> "Spec":
        items = fields.items() if isinstance(fields, Mapping) else fields
        return cls(name, tuple((str(f), t) for f, t in items))


def first_problem(spec: Spec) -> tuple[str, str] | None:
    """``(field, "name" | "type")`` for the first invalid field in order, else ``None``.

    The name is checked before the type.
    """
    for field, typ in spec.fields:
        if field is None or not _FIELD_NAME_RE.match(field):
            return (field, "name")
        if typ not in SPEC_TYPES:
            return (field, "type")
    return None


def validate(spec: Spec) -> Spec:
    """Raise :class:`SpecError` naming the first invalid field; return the spec otherwise."""
    if not spec.fields:
        raise SpecError(f"{spec.name}: spec has no fields")
    problem = first_problem(spec)
    if problem is not None:
        field, what = problem
        if what == "name":
            raise SpecError(f"{spec.name}: invalid field name {field!r}")
        raise SpecError(f"{spec.name}: field {field!r} has invalid type {spec.type_of(field)!r}")
    seen: set[str] = set()
    for field in spec.names:
        if field in seen:
            raise SpecError(f"{spec.name}: field {field!r} is declared twice")
        seen.add(field)
    return spec


def specs_from_table(specs: DataFrame, names: Iterable[str] | None = None) -> dict[str, Spec]:
    """Load specs from a ``(spec_name, position, field, type)`` table.

    Spec tables are small metadata (one row per declared field), so the rows
    of the requested specs are brought to the driver, where the read schema
    is built.  Missing specs raise :class:`SpecError`.
    """
    wanted = list(names) if names is not None else None
    # A row repeated with the same spec and position is a copy, not a second field.
    rows = specs.select("spec_name", "position", "field", "type").dropDuplicates(["spec_name", "position"])
    if wanted is not None:
        rows = rows.where(F.col("spec_name").isin(wanted))
    by_name: dict[str, list[tuple[int, str, str | None]]] = {}
    for r in rows.collect():
        by_name.setdefault(r["spec_name"], []).append((r["position"], r["field"], r["type"]))
    out = {
        name: Spec(name, tuple((f, t) for _, f, t in sorted(items, key=lambda x: x[0])))
        for name, items in by_name.items()
    }
    if wanted is not None:
        missing = [n for n in wanted if n not in out]
        if missing:
            raise SpecError(f"spec(s) not found: {', '.join(missing)}")
    return out


def load_spec(specs: DataFrame, name: str, *, check: bool = True) -> Spec:
    """One named spec from a spec table, validated unless ``check`` is false."""
    spec = specs_from_table(specs, [name])[name]
    return validate(spec) if check else spec


def spec_name_for(entity: str) -> str:
    """The conventional spec name of an entity folder: non-identifier characters
    become ``_``, then upper case, then ``_SCHEMA``."""
    return re.sub(r"[^a-zA-Z0-9_]", "_", entity).upper() + "_SCHEMA"


def name_is_valid(field: Column) -> Column:
    return field.isNotNull() & field.rlike(f"^{FIELD_NAME_PATTERN}$")


def type_is_valid(typ: Column) -> Column:
    return typ.isNotNull() & typ.isin(*SPEC_TYPES)


def validate_spec_table(specs: DataFrame) -> DataFrame:
    """Check every spec of a spec table as a Spark job.

    One row per ``spec_name``: ``field_count``, ``is_valid``, and for an
    invalid spec the first offending field in position order and whether its
    ``name`` or its ``type`` is wrong.
    """
    problem = (
        F.when(~name_is_valid(F.col("field")), F.lit("name"))
        .when(~type_is_valid(F.col("type")), F.lit("type"))
    )
    flagged = specs.select("spec_name", "position", "field", problem.alias("problem"))
    bad = F.col("problem").isNotNull()
    first_bad = F.min_by(F.struct("field", "problem"), F.when(bad, F.col("position")))
    return (
        flagged.groupBy("spec_name")
        .agg(
            F.count(F.lit(1)).alias("field_count"),
            F.count_if(bad).alias("bad_fields"),
            first_bad.alias("first"),
        )
        .select(
            "spec_name",
            "field_count",
            (F.col("bad_fields") == 0).alias("is_valid"),
            F.when(F.col("bad_fields") > 0, F.col("first.field")).alias("first_bad_field"),
            F.when(F.col("bad_fields") > 0, F.col("first.problem")).alias("problem"),
        )
    )
