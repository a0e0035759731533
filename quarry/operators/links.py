"""Whether the ids by which records refer to each other exist in the entity referred to.

All references of all entities are brought into one narrow table and looked up
together by (entity, id), whatever the number of links.  A much-cited id is
looked up once, and only missing ids are joined back to the records that use them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.works import decode
from quarry.sources.sinks import staged

#: Per entity its links: name, entity referred to, field, the field's schema, and the path of the id inside it (empty for the value itself).
LINKS = {
    "works": [
        ("work_author", "authors", "authorships", "array<struct<author:struct<id:string>>>", "author.id"),
        ("work_institution", "institutions", "authorships", "array<struct<institutions:array<struct<id:string>>>>", "institutions[].id"),
        ("work_source", "sources", "locations", "array<struct<source:struct<id:string>>>", "source.id"),
        ("work_topic", "topics", "topics", "array<struct<id:string>>", "id"),
        ("work_funder", "funders", "funders", "array<struct<id:string>>", "id"),
        ("work_award", "awards", "awards", "array<struct<id:string>>", "id"),
        ("work_related", "works", "related_works", "array<string>", ""),
    ],
    "awards": [("award_funder", "funders", "funder", "struct<id:string>", "id"), ("award_work", "works", "funded_outputs", "array<string>", "")],
    "authors": [("author_institution", "institutions", "affiliations", "array<struct<institution:struct<id:string>>>", "institution.id")],
    "sources": [("source_publisher", "publishers", "host_organization", "string", "")],
}


def _ids(value: Column, schema: str, path: str) -> Column:
    """All ids that a field's value names, as an array; a step marked ``[]`` leads to a list in each element of a list."""
    for step in filter(None, path.split(".")):
        value = value[step.removesuffix("[]")]
        if step.endswith("[]"):
            value = F.flatten(F.filter(value, lambda inner: inner.isNotNull()))
    return value if schema.startswith("array<") else F.array(value)


def references(records: DataFrame, entity: str) -> DataFrame:
    """``(link, target, record, ref)`` for every id that ``records`` of ``entity`` refer to; each field holds JSON text."""
    found = []
    for link, target, field, schema, path in LINKS[entity]:
        value = F.col(field) if schema == "string" else decode(F.col(field), schema)
        refs = F.array_distinct(F.coalesce(_ids(value, schema, path), F.array().cast("array<string>")))
        found.append(F.struct(F.lit(link).alias("link"), F.lit(target).alias("target"), refs.alias("refs")))
    by_link = records.select(F.col("id").alias("record"), F.inline(F.array(*found)))
    return by_link.select("link", "target", "record", F.explode("refs").alias("ref")).where("ref is not null")


def check_links(records: dict[str, DataFrame]) -> DataFrame:
    """One row per link: distinct ``ids`` referred to, ``missing_ids`` among them, and ``affected_records`` that refer to those.

    ``records`` holds each entity's records by name, with ``id`` and the
    fields that :data:`LINKS` names for it.
    """
    spark = records["works"].sparkSession
    refs = staged(reduce(DataFrame.unionByName, [references(records[e], e) for e in LINKS]), "references")
    known = reduce(DataFrame.unionByName, [df.select(F.lit(e).alias("target"), F.col("id").alias("ref")) for e, df in records.items()]).distinct()
    looked_up = refs.select("link", "target", "ref").distinct().join(known.withColumn("known", F.lit(True)), ["target", "ref"], "left")
    counts = looked_up.groupBy("link").agg(F.count("*").alias("ids"), F.count_if(F.col("known").isNull()).alias("missing_ids"))
    missing = looked_up.where("known is null").select("link", "ref")
    affected = refs.join(missing, ["link", "ref"]).where("record is not null").select("link", "record").distinct().groupBy("link").agg(F.count("*").alias("affected_records"))
    links = spark.createDataFrame([(link[0],) for entity in LINKS.values() for link in entity], "link string")
    return links.join(counts, "link", "left").join(affected, "link", "left").fillna(0, ["ids", "missing_ids", "affected_records"])
