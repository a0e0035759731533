"""Works recorded under several ids: equal titles and an author in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import component_labels
from quarry.operators.works import work_author_affiliations


def title_key(title: Column) -> Column:
    """A title in upper case with only its letters, marks and numbers; NULL if none are left."""
    return F.nullif(F.regexp_replace(F.upper(title), r"[^\p{L}\p{M}\p{N}]+", ""), F.lit(""))


def same_work_groups(works: DataFrame) -> DataFrame:
    """``(group_id, work_id, group_size)`` for every id that matches another one.

    Ids match if they share a title and an author; groups are the connected
    components, named by their smallest id.  All ids with one title and one
    author match each other, so each is linked to the smallest of them only:
    the links grow with the works, also where thousands share a title.
    """
    titles = works.select("id", F.sha2(title_key(F.col("title")), 256).alias("title")).where("id is not null and title is not null").distinct()
    authors = work_author_affiliations(works.select("id", "doi", "publication_year", "authorships"))
    authors = authors.select(F.col("work_id").alias("id"), "author_id").where("author_id is not null").distinct()
    holders = titles.join(authors, "id")
    shared = holders.groupBy("title", "author_id").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = holders.join(shared, ["title", "author_id"]).select(F.col("first").alias("u"), F.col("id").alias("v"))
    members = component_labels(links)
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "component").select(F.col("component").alias("group_id"), F.col("id").alias("work_id"), "group_size")
