"""Flat tables derived from ingested works.

Each function takes the ingested works table (typed scalars, nested values as
JSON text) and returns one flat table.  Nested values are decoded with
partial schemas that name only the keys a table uses, so absent keys and
NULL parents give NULL and extra keys cost nothing.

Array rules, shared by every one-row-per-element table:

* a NULL array, an absent key or the JSON text ``null`` gives no row;
* ``[]`` gives one row whose element columns are NULL (``keep_empty=False``
  drops it instead);
* ``n`` elements give ``n`` rows; repeated works and repeated elements are kept.

Plans stay narrow: the raw text is filtered before decoding, each JSON column
is parsed once (``explode_outer(from_json(...))`` in one projection, nested
fields read in the next), and nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.abstract import with_rebuilt_abstract

# Partial decode schemas: the nested keys each derived table reads.
PRIMARY_TOPIC = (
    "struct<id:string, display_name:string, score:double,"
    " subfield:struct<id:string, display_name:string>,"
    " field:struct<id:string, display_name:string>,"
    " domain:struct<id:string, display_name:string>>"
)
OPEN_ACCESS = "struct<is_oa:boolean, oa_status:string, oa_url:string>"
PRIMARY_LOCATION = (
    "struct<raw_source_name:string, source:struct<id:string, display_name:string,"
    " type:string, issn_l:string, host_organization_name:string>>"
)
IDS = "struct<native:string, doi:string, mag:string, pmid:string, pmcid:string>"
INSTITUTION = (
    "struct<id:string, display_name:string, ror:string, country_code:string,"
    " type:string, lineage:array<string>>"
)
AUTHORSHIPS = (
    "array<struct<author_position:string, raw_author_name:string,"
    " author:struct<id:string, display_name:string, orcid:string>,"
    " is_corresponding:boolean, countries:array<string>, raw_affiliation_strings:array<string>,"
    f" institutions:array<{INSTITUTION}>>>"
)
TOPICS = (
    "array<struct<id:string, display_name:string, score:double,"
    " subfield:struct<display_name:string>, field:struct<display_name:string>,"
    " domain:struct<display_name:string>>>"
)
LOCATION_SOURCE = (
    "struct<id:string, display_name:string, issn_l:string, type:string, is_oa:boolean,"
    " is_in_doaj:boolean, is_core:boolean, host_organization:string,"
    " host_organization_name:string>"
)
LOCATIONS = (
    "array<struct<is_oa:boolean, is_published:boolean, is_accepted:boolean,"
    " landing_page_url:string, pdf_url:string, license:string, license_id:string,"
    " version:string, provenance:string, raw_source_name:string,"
    f" source:{LOCATION_SOURCE}>>"
)
COUNTS_BY_YEAR = "array<struct<year:bigint, cited_by_count:bigint>>"
REFERENCED_WORKS = "array<string>"

DERIVED_TABLES = (
    "work_base",
    "work_title_abstracts",
    "work_author_affiliations",
    "work_topics",
    "work_referenced_works",
    "work_counts_by_year",
    "work_locations",
    "work_ids",
)


def present_json(text: Column) -> Column:
    """JSON text that holds a value: not NULL and not the text ``null``."""
    return text.isNotNull() & (F.trim(text) != "null")


def decode(text: Column, schema: str) -> Column:
    """Decode JSON text with a partial schema; the text ``null`` is NULL."""
    return F.from_json(F.nullif(F.trim(text), F.lit("null")), schema)


def exploded(works: DataFrame, carry: list[str], json_col: str, schema: str, keep_empty: bool) -> DataFrame:
    """One row per array element (``elem``), carrying ``carry``; see module rules."""
    gen = F.explode_outer if keep_empty else F.explode
    return works.where(present_json(F.col(json_col))).select(
        *[F.col(c) for c in carry], gen(decode(F.col(json_col), schema)).alias("elem")
    )


def work_base(works: DataFrame) -> DataFrame:
    """One row per work: scalars plus primary topic, open access and primary location."""
    decoded = works.select(
        F.col("id").alias("work_id"),
        "doi",
        "publication_year",
        "publication_date",
        "language",
        "type",
        "cited_by_count",
        "fwci",
        "referenced_works_count",
        "authors_count",
        "institutions_distinct_count",
        "countries_distinct_count",
        "is_retracted",
        "is_paratext",
        "has_fulltext",
        decode(F.col("primary_topic"), PRIMARY_TOPIC).alias("pt"),
        decode(F.col("open_access"), OPEN_ACCESS).alias("oa"),
        decode(F.col("primary_location"), PRIMARY_LOCATION).alias("pl"),
    )
    scalars = [c for c in decoded.columns if c not in ("pt", "oa", "pl")]
    hierarchy = []
    for level in ("subfield", "field", "domain"):
        hierarchy += [
            F.col(f"pt.{level}.id").alias(f"primary_{level}_id"),
            F.col(f"pt.{level}.display_name").alias(f"primary_{level}_name"),
        ]
    return decoded.select(
        *scalars,
        F.col("pt.id").alias("primary_topic_id"),
        F.col("pt.display_name").alias("primary_topic_name"),
        F.col("pt.score").alias("primary_topic_score"),
        *hierarchy,
        F.col("oa.is_oa").alias("is_oa"),
        F.col("oa.oa_status").alias("oa_status"),
        F.col("oa.oa_url").alias("oa_url"),
        F.col("pl.raw_source_name").alias("raw_source_name"),
        F.col("pl.source.id").alias("source_id"),
        F.col("pl.source.display_name").alias("source_name"),
        F.col("pl.source.type").alias("source_type"),
        F.col("pl.source.issn_l").alias("issn_l"),
        F.col("pl.source.host_organization_name").alias("host_organization_name"),
    )


def work_title_abstracts(works: DataFrame) -> DataFrame:
    """One row per work with the abstract rebuilt from its inverted index."""
    base = works.select(
        F.col("id").alias("work_id"), "doi", "title", F.col("abstract_inverted_index").alias("__index")
    )
    return with_rebuilt_abstract(base, "__index", "abstract").select("work_id", "doi", "title", "abstract")


def _author_columns() -> list[Column]:
    return [
        F.col("elem.author_position").alias("author_position"),
        F.col("elem.raw_author_name").alias("raw_author_name"),
        F.col("elem.author.id").alias("author_id"),
        F.col("elem.author.display_name").alias("author_display_name"),
        F.col("elem.author.orcid").alias("orcid"),
        F.col("elem.is_corresponding").alias("is_corresponding"),
    ]


def work_author_affiliations(works: DataFrame, *, keep_empty: bool = True) -> DataFrame:
    """One row per work, author and institution; an author without institutions
    keeps one row with NULL institution columns."""
    carry = ["work_id", "doi", "publication_year"]
    authors = exploded(works.withColumnRenamed("id", "work_id"), carry, "authorships", AUTHORSHIPS, keep_empty)
    per_inst = authors.select(
        *carry,
        *_author_columns(),
        F.array_join(F.col("elem.countries"), ", ").alias("countries"),
        F.array_join(F.col("elem.raw_affiliation_strings"), " | ").alias("raw_affiliation_strings"),
        F.explode_outer(F.col("elem.institutions")).alias("inst"),
    )
    return per_inst.select(
        *carry,
        "author_position",
        "raw_author_name",
        "author_id",
        "author_display_name",
        "orcid",
        "is_corresponding",
        "countries",
        "raw_affiliation_strings",
        F.col("inst.id").alias("institution_id"),
        F.col("inst.display_name").alias("institution_display_name"),
        F.col("inst.ror").alias("institution_ror"),
        F.col("inst.country_code").alias("institution_country_code"),
        F.col("inst.type").alias("institution_type"),
        F.array_join(F.col("inst.lineage"), ", ").alias("institution_lineage"),
    )


def work_author_first_institution(works: DataFrame) -> DataFrame:
    """One row per work and author of a non-empty authorships list, with only the
    author's first institution and the countries list as JSON text."""
    carry = ["work_id", "doi", "publication_year"]
    authors = exploded(works.withColumnRenamed("id", "work_id"), carry, "authorships", AUTHORSHIPS, False)
    first = F.get(F.col("elem.institutions"), 0)
    return authors.select(
        *carry,
        *_author_columns(),
        F.to_json(F.col("elem.countries")).alias("countries"),
        first["id"].alias("first_institution_id"),
        first["display_name"].alias("first_institution_display_name"),
        first["ror"].alias("first_institution_ror"),
        first["country_code"].alias("first_institution_country_code"),
        first["type"].alias("first_institution_type"),
    )


def work_topics(works: DataFrame, *, keep_empty: bool = True) -> DataFrame:
    """One row per work and topic, with the topic's hierarchy names."""
    topics = exploded(works.withColumnRenamed("id", "work_id"), ["work_id"], "topics", TOPICS, keep_empty)
    return topics.select(
        "work_id",
        F.col("elem.id").alias("topic_id"),
        F.col("elem.display_name").alias("topic_display_name"),
        F.col("elem.score").alias("topic_score"),
        F.col("elem.subfield.display_name").alias("subfield"),
        F.col("elem.field.display_name").alias("field"),
        F.col("elem.domain.display_name").alias("domain"),
    )


def work_referenced_works(works: DataFrame, *, keep_empty: bool = True) -> DataFrame:
    """The citation edge list: one row per citing work and cited work id."""
    carry = ["work_id", "publication_year"]
    refs = exploded(works.withColumnRenamed("id", "work_id"), carry, "referenced_works", REFERENCED_WORKS, keep_empty)
    return refs.select(*carry, F.col("elem").alias("referenced_work_id"))


def work_counts_by_year(works: DataFrame, *, keep_empty: bool = True) -> DataFrame:
    """One row per work and year of its yearly citation counts."""
    carry = ["work_id", "publication_year"]
    counts = exploded(works.withColumnRenamed("id", "work_id"), carry, "counts_by_year", COUNTS_BY_YEAR, keep_empty)
    return counts.select(
        *carry,
        F.col("elem.year").alias("count_year"),
        F.col("elem.cited_by_count").alias("cited_by_count"),
    )


def work_locations(works: DataFrame, *, keep_empty: bool = True) -> DataFrame:
    """One row per work and location, with the location's source."""
    carry = ["work_id", "publication_year"]
    locs = exploded(works.withColumnRenamed("id", "work_id"), carry, "locations", LOCATIONS, keep_empty)
    plain = [
        "is_oa", "is_published", "is_accepted", "landing_page_url", "pdf_url", "license",
        "license_id", "version", "provenance", "raw_source_name",
    ]
    source = [
        ("source_id", "id"),
        ("source_name", "display_name"),
        ("issn_l", "issn_l"),
        ("source_type", "type"),
        ("source_is_oa", "is_oa"),
        ("source_is_in_doaj", "is_in_doaj"),
        ("source_is_core", "is_core"),
        ("source_host_organization", "host_organization"),
        ("source_host_organization_name", "host_organization_name"),
    ]
    return locs.select(
        *carry,
        *[F.col(f"elem.{c}").alias(c) for c in plain],
        *[F.col(f"elem.source.{src}").alias(out) for out, src in source],
    )


def work_ids(works: DataFrame) -> DataFrame:
    """One row per work with one column per identifier scheme."""
    decoded = works.select(F.col("id").alias("work_id"), "doi", decode(F.col("ids"), IDS).alias("ids"))
    return decoded.select(
        "work_id",
        "doi",
        F.col("ids.native").alias("native_id"),
        F.col("ids.doi").alias("ids_doi"),
        F.col("ids.mag").alias("mag"),
        F.col("ids.pmid").alias("pmid"),
        F.col("ids.pmcid").alias("pmcid"),
    )


def derived_table(works: DataFrame, name: str) -> DataFrame:
    """One of :data:`DERIVED_TABLES` by name."""
    builders = {
        "work_base": work_base,
        "work_title_abstracts": work_title_abstracts,
        "work_author_affiliations": work_author_affiliations,
        "work_topics": work_topics,
        "work_referenced_works": work_referenced_works,
        "work_counts_by_year": work_counts_by_year,
        "work_locations": work_locations,
        "work_ids": work_ids,
    }
    if name not in builders:
        raise ValueError(f"unknown derived table {name!r}")
    return builders[name](works)
