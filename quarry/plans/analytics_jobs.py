"""Runnable analytics and diagnostics over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from the
folder and returns a summary DataFrame computed by the operators in
:mod:`quarry.operators.analytics`, :mod:`quarry.operators.quality` and
:mod:`quarry.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.catalog import validate_spec_table
from quarry.functions.abstract import with_rebuilt_abstract
from quarry.operators import analytics as A
from quarry.operators import graph as G
from quarry.operators import ingest as I
from quarry.operators import quality as Q
from quarry.operators import works as W
from quarry.plans import ingest_jobs as IJ
from quarry.plans import tables as T
from quarry.sources import snapshot as S


def _works(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.works(spark, data_dir)


def works_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.works_by_year_type(_works(spark, data_dir))


def oa_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.oa_status_by_year(W.work_base(_works(spark, data_dir)))


def citations_received(spark: SparkSession, data_dir: str) -> DataFrame:
    works = _works(spark, data_dir)
    edges = W.work_referenced_works(works).where(F.col("referenced_work_id").isNotNull())
    return A.citations_received(edges, works)


def top_cited_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_cited_per_year(_works(spark, data_dir))


def author_work_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.author_work_counts(W.work_author_affiliations(_works(spark, data_dir)))


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    works = _works(spark, data_dir)
    return A.author_impact(W.work_author_affiliations(works), works)


def institution_country_year_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.institution_country_year_works(W.work_author_affiliations(_works(spark, data_dir)))


def country_collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.country_collaboration_pairs(W.work_author_affiliations(_works(spark, data_dir)))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.coauthor_pairs(_works(spark, data_dir))


def topic_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.topic_year_counts(_works(spark, data_dir))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.source_summary(W.work_base(_works(spark, data_dir)))


def publisher_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.publisher_retractions(_works(spark, data_dir))


def citation_age(spark: SparkSession, data_dir: str) -> DataFrame:
    works = _works(spark, data_dir)
    return A.citation_age(W.work_referenced_works(works), works)


def citations_by_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.citations_by_year_totals(W.work_counts_by_year(_works(spark, data_dir)))


def license_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.license_distribution(W.work_locations(_works(spark, data_dir)))


def identifier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.identifier_coverage(_works(spark, data_dir))


def doi_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.doi_conflicts(_works(spark, data_dir))


def fwci_by_field_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fwci_by_field_year(W.work_base(_works(spark, data_dir)))


def duplicate_work_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_work_ids(_works(spark, data_dir))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    works = _works(spark, data_dir)
    return A.dangling_references(W.work_referenced_works(works), works)


def approx_top_cited_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_top_cited_references(W.work_referenced_works(_works(spark, data_dir)))


def approx_distinct_authors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_authors_by_year(W.work_author_affiliations(_works(spark, data_dir)))


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_citation_quantiles(_works(spark, data_dir))


def _abstracts_with_year(works: DataFrame) -> DataFrame:
    base = works.select(F.col("id").alias("work_id"), "publication_year", "abstract_inverted_index")
    return with_rebuilt_abstract(base, "abstract_inverted_index", "abstract")


def abstract_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.abstract_word_counts(_abstracts_with_year(_works(spark, data_dir)))


def abstract_term_search(spark: SparkSession, data_dir: str, term: str = "icnor") -> DataFrame:
    """Works whose rebuilt abstract contains ``term`` (default: a word of the test corpus)."""
    return A.abstract_term_search(W.work_title_abstracts(_works(spark, data_dir)), term)


def institution_root_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.institution_root_works(_works(spark, data_dir))


def award_funded_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per award and funded work id, marking ids present in the works table."""
    spec = T.spec(spark, data_dir, "AWARDS_SCHEMA")
    awards = I.decode_records(IJ.entity_lines(spark, data_dir, "awards"), spec)
    outputs = awards.where(W.present_json(F.col("funded_outputs"))).select(
        F.col("id").alias("award_id"),
        W.decode(F.col("funder"), "struct<id:string>")["id"].alias("funder_id"),
        F.explode(W.decode(F.col("funded_outputs"), "array<string>")).alias("work_id"),
    )
    ids = _works(spark, data_dir).select(F.col("id").alias("work_id")).distinct().withColumn("__in", F.lit(True))
    return outputs.join(ids, "work_id", "left").select(
        "award_id", "funder_id", "work_id", F.coalesce(F.col("__in"), F.lit(False)).alias("in_works")
    )


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over distinct citation edges (self-citations dropped) of the works table."""
    works = _works(spark, data_dir)
    refs = W.work_referenced_works(works).where(F.col("referenced_work_id").isNotNull())
    nodes = works.select(F.col("id")).unionByName(refs.select(F.col("referenced_work_id").alias("id"))).distinct()
    edges = (
        refs.select(F.col("work_id").alias("src"), F.col("referenced_work_id").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    return G.pagerank(nodes, edges)


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the co-authorship graph, labelled by their smallest author id.

    Authors of one works row are linked through a star around the row's
    smallest author id, which connects the same authors as all co-author
    pairs with one edge per author instead of a quadratic number.
    """
    works = _works(spark, data_dir)
    arr = W.decode(F.col("authorships"), W.AUTHORSHIPS)
    ids = F.filter(F.transform(arr, lambda a: a["author"]["id"]), lambda x: x.isNotNull())
    rows = works.where(W.present_json(F.col("authorships"))).select(ids.alias("ids"))
    authors = rows.select(F.array_min("ids").alias("hub"), F.explode("ids").alias("author_id"))
    edges = authors.select(F.col("hub").alias("u"), F.col("author_id").alias("v"))
    nodes = authors.select(F.col("author_id").alias("id")).distinct()
    comps = G.connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comps.join(sizes, "component").select(F.col("id").alias("author_id"), "component", "component_size")


# ---------------------------------------------------------------- diagnostics


def validate_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_spec_table(T.specs(spark, data_dir))


def _gz_lines(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    cols = ["path", "line_no", "line"]
    frames = [T.lines(spark, data_dir, n).select(*cols) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(S.is_gz(F.col("path")))


def reject_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.malformed_lines(_gz_lines(spark, data_dir, "work_lines", "bad_lines"))


def record_size_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.oversized_records(_gz_lines(spark, data_dir, "work_lines", "entity_lines", "catalog_lines"))


def scalar_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of well-formed works records that their declared int, float or bool type rejects.

    Fields whose declared type is missing or unknown are not checked, so the
    diagnostic runs even on a spec that would fail validation.
    """
    spec = T.spec(spark, data_dir, "WORKS_SCHEMA", check=False)
    return Q.scalar_cast_errors(_gz_lines(spark, data_dir, "work_lines", "bad_lines"), spec)


def updated_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.updated_date_mismatch(S.select_partitioned(T.lines(spark, data_dir, "work_lines"), "works"))


def snapshot_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.file_inventory(T.table(spark, data_dir, "snapshot_files"))


def institution_top_cited_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each institution's share of papers among the most cited of their field and year."""
    works = _works(spark, data_dir)
    return A.institution_top_cited_share(W.work_base(works), W.work_author_affiliations(works))


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research areas: works grouped by whom they cite, with the size of each group.

    Cited works that the table lacks take part, because two works that cite
    the same ones belong together; only works of the table are returned.
    """
    works = _works(spark, data_dir)
    edges = W.work_referenced_works(works).where("work_id is not null and referenced_work_id is not null")
    found = G.communities(edges.select(F.col("work_id").alias("u"), F.col("referenced_work_id").alias("v")))
    members = found.join(works.select("id").distinct(), "id").select(F.col("id").alias("work_id"), F.col("community").alias("community_id"))
    sizes = members.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return members.join(sizes, "community_id").select("work_id", "community_id", "community_size")
