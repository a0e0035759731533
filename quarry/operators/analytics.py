"""Analytics over ingested works and their derived tables.

Every function takes DataFrames and returns a small summary DataFrame.  The
shapes follow one pattern so that skewed keys stay cheap at any scale:

* distinct counts first reduce to one row per ``(group, work)`` key, a
  shuffle hashed on both columns, so a hot group (one publisher holding a
  tenth of all works, one author on three percent of them) spreads over
  many tasks; the group totals then aggregate map-side before the second
  shuffle;
* joins on a much-repeated key (citations of a few famous works) come after
  an aggregation that leaves one row per key, so the join sees no hot key;
* top-k per group uses ``row_number() <= k``, which Spark plans as a group
  limit applied before the shuffle as well as after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import works as W


def distinct_counts(
    rows: DataFrame,
    group: list[str],
    key: str,
    *,
    distinct_name: str = "works",
    rows_name: str | None = None,
    flags: dict[str, Column] | None = None,
) -> DataFrame:
    """Per ``group``: distinct non-null ``key`` values, optionally the row count,
    and for each flag the distinct keys for which it holds in some row.

    Rows are first reduced to one per ``(group, key)``; NULL groups are groups
    of their own.
    """
    flags = flags or {}
    keyed = rows.where(F.col(key).isNotNull())
    per_key = keyed.groupBy(*group, key).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(name) for name, c in flags.items()],
    )
    out = per_key.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias(distinct_name),
        F.sum("__rows").cast("bigint").alias("__rows"),
        *[F.sum(name).cast("bigint").alias(name) for name in flags],
    )
    cols = [*group, distinct_name] + ([F.col("__rows").alias(rows_name)] if rows_name else []) + list(flags)
    return out.select(*cols)


# ---------------------------------------------------------------- works table


def works_by_year_type(works: DataFrame) -> DataFrame:
    """Works rows (repeats counted) and distinct ids per publication year and type."""
    out = distinct_counts(works, ["publication_year", "type"], "id", rows_name="rows")
    return out.select("publication_year", "type", "rows", "works")


def publisher_retractions(works: DataFrame) -> DataFrame:
    """Distinct works, retracted works and their share per publisher."""
    out = distinct_counts(
        works, ["publisher"], "id", flags={"retracted": F.col("is_retracted") == F.lit(True)}
    )
    return out.select("publisher", "works", "retracted", (F.col("retracted") / F.col("works")).alias("retracted_share"))


def top_cited_per_year(works: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most cited works of each publication year.

    Each ``(id, year)`` counts once with its largest citation count; ties are
    broken by id.
    """
    per_work = (
        works.where(F.col("publication_year").isNotNull() & F.col("cited_by_count").isNotNull())
        .groupBy("id", "publication_year")
        .agg(F.max("cited_by_count").alias("cited_by_count"))
    )
    w = Window.partitionBy("publication_year").orderBy(F.col("cited_by_count").desc(), F.col("id").asc())
    return (
        per_work.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("publication_year", F.col("rank").cast("int"), F.col("id").alias("work_id"), "cited_by_count")
    )


def approx_citation_quantiles(works: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row counts and approximate median and 90th percentile of citation
    counts per year; the rank error is at most ``rows / accuracy``."""
    vals = works.where(F.col("publication_year").isNotNull() & F.col("cited_by_count").isNotNull())
    q = F.percentile_approx("cited_by_count", [0.5, 0.9], accuracy)
    return vals.groupBy("publication_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("q")
    ).select("publication_year", "rows", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def doi_key(doi: Column, resolver: str = "https://doi.example/") -> Column:
    """A DOI compared loosely: white space trimmed, lower case, resolver prefix removed."""
    trimmed = F.regexp_replace(doi, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    lowered = F.lower(trimmed)
    return F.when(lowered.startswith(resolver), F.substring(lowered, len(resolver) + 1, 1 << 20)).otherwise(lowered)


def doi_conflicts(works: DataFrame, resolver: str = "https://doi.example/") -> DataFrame:
    """Normalised DOIs held by at least two distinct work ids."""
    keyed = works.where(F.col("doi").isNotNull()).select("id", doi_key(F.col("doi"), resolver).alias("doi_norm"))
    out = distinct_counts(keyed.where(F.col("doi_norm") != ""), ["doi_norm"], "id", rows_name="rows")
    return out.where(F.col("works") >= 2).select("doi_norm", "works", "rows")


def duplicate_work_ids(works: DataFrame) -> DataFrame:
    """Ids found in two or more works rows: row count, distinct ``updated_date``
    texts and exact copies (rows minus distinct whole rows).

    Whole-row comparison runs only on the rows of repeated ids, found first
    by a cheap count per id.
    """
    repeated = works.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    rows_of = works.join(repeated.select("id"), "id", "left_semi")
    distinct_rows = rows_of.groupBy(*works.columns).agg(F.lit(1).alias("__one")).groupBy("id").agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    versions = rows_of.groupBy("id").agg(F.count_distinct("updated_date").alias("versions"))
    return (
        repeated.join(versions, "id").join(distinct_rows, "id")
        .select(
            "id",
            F.col("rows").cast("bigint"),
            F.col("versions").cast("bigint"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
        )
    )


# ---------------------------------------------------------------- derived tables


def oa_status_by_year(work_base: DataFrame) -> DataFrame:
    """Open-access status mix per year: distinct works per status and their share
    of the year's distinct works."""
    by_status = distinct_counts(work_base, ["publication_year", "oa_status"], "work_id")
    per_year = distinct_counts(work_base, ["publication_year"], "work_id", distinct_name="year_works")
    per_year = per_year.withColumnRenamed("publication_year", "__year")
    return by_status.join(per_year, F.col("publication_year").eqNullSafe(F.col("__year"))).select(
        "publication_year",
        "oa_status",
        "works",
        (F.col("works") / F.col("year_works")).alias("share"),
    )


def source_summary(work_base: DataFrame) -> DataFrame:
    """Per primary source: distinct works, open-access works and the sum of each
    work's largest citation count (NULL as 0)."""
    rows = work_base.where(F.col("source_id").isNotNull())
    per_work = rows.groupBy("source_id", "work_id").agg(
        F.max(F.coalesce(F.col("is_oa"), F.lit(False)).cast("int")).alias("oa"),
        F.coalesce(F.max("cited_by_count"), F.lit(0)).alias("cites"),
    )
    return per_work.groupBy("source_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("works"),
        F.sum("oa").cast("bigint").alias("oa_works"),
        F.sum("cites").cast("bigint").alias("citations"),
    )


def fwci_by_field_year(work_base: DataFrame) -> DataFrame:
    """Rows and mean FWCI per primary field and year (rows with a FWCI)."""
    return (
        work_base.where(F.col("fwci").isNotNull())
        .groupBy("primary_field_name", "publication_year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("fwci").alias("mean_fwci"))
    )


def author_work_counts(affiliations: DataFrame) -> DataFrame:
    """Per author: distinct works, first-authored works and corresponding-author works."""
    out = distinct_counts(
        affiliations.where(F.col("author_id").isNotNull()),
        ["author_id"],
        "work_id",
        flags={
            "first_author_works": F.col("author_position") == F.lit("first"),
            "corresponding_works": F.col("is_corresponding") == F.lit(True),
        },
    )
    return out.select("author_id", "works", "first_author_works", "corresponding_works")


def author_impact(affiliations: DataFrame, works: DataFrame) -> DataFrame:
    """Per author: works, their citations, h-index, i10-index, and first and last year.

    A work recorded several times has its largest citation count and its
    earliest year.  Works are first counted per author and citation count, so
    the running count behind the h-index sees one row per distinct count, however
    many works an author has.
    """
    rated = works.groupBy(F.col("id").alias("work_id")).agg(
        F.coalesce(F.max("cited_by_count"), F.lit(0)).cast("bigint").alias("cited"), F.min("publication_year").cast("bigint").alias("year")
    )
    written = affiliations.where(F.col("author_id").isNotNull()).select("author_id", "work_id").distinct()
    levels = written.join(rated, "work_id").groupBy("author_id", "cited").agg(
        F.count("*").alias("n"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    as_cited = F.sum("n").over(Window.partitionBy("author_id").orderBy(F.desc("cited")))
    return levels.withColumn("h", F.least("cited", as_cited)).groupBy("author_id").agg(
        F.sum("n").alias("works"),
        F.sum(F.col("n") * F.col("cited")).alias("citations"),
        F.max("h").alias("h_index"),
        F.coalesce(F.sum(F.when(F.col("cited") >= 10, F.col("n"))), F.lit(0)).alias("i10_index"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def top_cited_bounds(papers: DataFrame, share_of: int = 10) -> DataFrame:
    """``(publication_year, primary_field_id, bound)``: citations from which a paper is among the top 1/``share_of``.

    Fewer than that share of the group's papers have more citations than
    ``bound``.  Ranks come from the number of papers per citation count, so a
    field's papers are never sorted in one task.
    """
    group = ["publication_year", "primary_field_id"]
    counts = papers.groupBy(*group, "citations").agg(F.count("*").alias("n"))
    every = Window.partitionBy(*group)
    more = F.coalesce(F.sum("n").over(every.orderBy(F.desc("citations")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = counts.select(*group, "citations", more.alias("more"), F.sum("n").over(every).alias("total"))
    return ranked.where(F.col("more") * share_of < F.col("total")).groupBy(*group).agg(F.min("citations").alias("bound"))


def institution_top_cited_share(work_base: DataFrame, affiliations: DataFrame) -> DataFrame:
    """What share of each institution's papers is among the 10% most cited of their field and year.

    A paper of k institutions counts 1/k for each in ``credit`` and ``top_credit``.
    """
    group = ["publication_year", "primary_field_id"]
    papers = work_base.dropna(subset=["work_id", *group]).groupBy("work_id", *group).agg(F.coalesce(F.max("cited_by_count"), F.lit(0)).alias("citations"))
    top = F.col("citations") >= F.col("bound")
    rated = papers.join(top_cited_bounds(papers), group).select("work_id", top.alias("top"))
    institutions = affiliations.where("institution_id is not null").groupBy("work_id").agg(F.collect_set("institution_id").alias("ids"))  # those of one paper
    parts = rated.join(institutions, "work_id").select("top", (1 / F.size("ids")).alias("part"), F.explode("ids").alias("institution_id"))
    sums = parts.groupBy("institution_id").agg(
        F.count("*").alias("papers"), F.sum("part").alias("credit"), F.count_if("top").alias("top_papers"), F.coalesce(F.sum(F.when(F.col("top"), F.col("part"))), F.lit(0.0)).alias("top_credit")
    )
    return sums.withColumn("top_share", F.col("top_credit") / F.col("credit"))


def institution_country_year_works(affiliations: DataFrame) -> DataFrame:
    """Distinct works per institution country and publication year."""
    rows = affiliations.where(F.col("institution_id").isNotNull())
    return distinct_counts(rows, ["institution_country_code", "publication_year"], "work_id")


def approx_distinct_authors_by_year(affiliations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct authors per publication year from HLL sketches.

    ``lg_config_k = 14`` gives a relative standard error near 0.8%, so the 5%
    bound sits beyond six standard errors; small groups stay in the sketch's
    exact list mode.
    """
    rows = affiliations.where(F.col("author_id").isNotNull())
    return rows.groupBy("publication_year").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_config_k))).cast("bigint").alias("authors")
    )


# Members of one group joined as one block; larger groups are split into blocks.
PAIR_BLOCK = 256


def pair_counts(members: DataFrame, group: str, member: str, *, block: int = PAIR_BLOCK) -> DataFrame:
    """Groups shared by each unordered pair of distinct members: ``(a, b, groups)``.

    ``members`` holds distinct ``(group, member)`` rows.  A group with ``n``
    members is split into ``k = ceil(n / block)`` hash blocks and each block
    pair becomes its own join key, every row being copied to the ``k`` keys
    of its block.  So the pairs of a very large group are produced by many
    tasks, each comparing at most ``2 * block`` rows with as many, instead of
    one task comparing ``n`` rows with ``n``; groups up to ``block`` members
    keep a single key.  Each pair is emitted once: under the key of exactly
    its two members' blocks.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    blocks = F.greatest(F.ceil(F.col("__n") / F.lit(block)), F.lit(1)).cast("int")
    keyed = (
        members.join(sizes, group)
        .withColumn("__k", blocks)
        .withColumn("__b", F.pmod(F.xxhash64(F.col(member)), F.col("__k")).cast("int"))
        .withColumn("__c", F.explode(F.sequence(F.lit(0), F.col("__k") - 1)))
        .select(
            group, member, "__b",
            F.least("__b", "__c").alias("__p"),
            F.greatest("__b", "__c").alias("__q"),
        )
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    on = (
        (F.col(f"a.{group}") == F.col(f"b.{group}"))
        & (F.col("a.__p") == F.col("b.__p"))
        & (F.col("a.__q") == F.col("b.__q"))
        & (F.col(f"a.{member}") < F.col(f"b.{member}"))
        & (F.least("a.__b", "b.__b") == F.col("a.__p"))
        & (F.greatest("a.__b", "b.__b") == F.col("a.__q"))
    )
    return a.join(b, on).groupBy(F.col(f"a.{member}").alias("a"), F.col(f"b.{member}").alias("b")).agg(
        F.count(F.lit(1)).cast("bigint").alias("groups")
    )


def coauthor_pairs(works: DataFrame, *, block: int = PAIR_BLOCK) -> DataFrame:
    """Works shared by each unordered pair of distinct authors (see :func:`pair_counts`)."""
    authors = (
        W.exploded(works.withColumnRenamed("id", "work_id"), ["work_id"], "authorships", W.AUTHORSHIPS, False)
        .select("work_id", F.col("elem.author.id").alias("author_id"))
        .where(F.col("author_id").isNotNull())
        .distinct()
    )
    return pair_counts(authors, "work_id", "author_id", block=block).select(
        F.col("a").alias("author_a"), F.col("b").alias("author_b"), F.col("groups").alias("works")
    )


def country_collaboration_pairs(affiliations: DataFrame) -> DataFrame:
    """Works linking each unordered pair of distinct institution countries."""
    countries = (
        affiliations.where(F.col("institution_country_code").isNotNull())
        .select("work_id", F.col("institution_country_code").alias("cc"))
        .distinct()
    )
    return pair_counts(countries, "work_id", "cc").select(
        F.col("a").alias("country_a"), F.col("b").alias("country_b"), F.col("groups").alias("works")
    )


def topic_year_counts(works: DataFrame) -> DataFrame:
    """Distinct works per topic and year, and those whose primary topic it is."""
    base = works.withColumnRenamed("id", "work_id").withColumn(
        "__primary", W.decode(F.col("primary_topic"), "struct<id:string>")["id"]
    )
    topics = W.exploded(base, ["work_id", "publication_year", "__primary"], "topics", W.TOPICS, False).select(
        "work_id", "publication_year", F.col("elem.id").alias("topic_id"), "__primary"
    ).where(F.col("topic_id").isNotNull())
    out = distinct_counts(
        topics, ["topic_id", "publication_year"], "work_id",
        flags={"primary_works": F.col("__primary") == F.col("topic_id")},
    )
    return out.select("topic_id", "publication_year", "works", "primary_works")


def citations_by_year_totals(counts_by_year: DataFrame) -> DataFrame:
    """Per calendar year: the sum of each work's largest count for that year, and the works."""
    per_work = (
        counts_by_year.where(F.col("work_id").isNotNull() & F.col("count_year").isNotNull())
        .groupBy("work_id", "count_year")
        .agg(F.coalesce(F.max("cited_by_count"), F.lit(0)).alias("c"))
    )
    return per_work.groupBy("count_year").agg(
        F.sum("c").cast("bigint").alias("citations"), F.count(F.lit(1)).cast("bigint").alias("works")
    )


def license_distribution(locations: DataFrame) -> DataFrame:
    """Locations (rows) and distinct works per license and version."""
    rows = locations.groupBy("license", "version").agg(F.count(F.lit(1)).cast("bigint").alias("locations"))
    works = distinct_counts(locations, ["license", "version"], "work_id")
    on = F.col("r_license").eqNullSafe(F.col("license")) & F.col("r_version").eqNullSafe(F.col("version"))
    r = rows.withColumnRenamed("license", "r_license").withColumnRenamed("version", "r_version")
    return r.join(works, on, "left").select(
        F.col("r_license").alias("license"),
        F.col("r_version").alias("version"),
        "locations",
        F.coalesce(F.col("works"), F.lit(0)).cast("bigint").alias("works"),
    )


def identifier_coverage(works: DataFrame) -> DataFrame:
    """Per year: distinct works and those carrying a DOI, MAG, PMID or PMCID in ``ids``."""
    ids = works.select("id", "publication_year", W.decode(F.col("ids"), W.IDS).alias("ids"))
    def has(c: str) -> Column:
        return F.col(f"ids.{c}").isNotNull() & (F.col(f"ids.{c}") != "")

    out = distinct_counts(
        ids, ["publication_year"], "id",
        flags={"with_doi": has("doi"), "with_mag": has("mag"), "with_pmid": has("pmid"), "with_pmcid": has("pmcid")},
    )
    return out.select("publication_year", "works", "with_doi", "with_mag", "with_pmid", "with_pmcid")


def abstract_word_counts(abstracts_with_year: DataFrame) -> DataFrame:
    """Per year: abstracts, total words and the longest abstract in words."""
    words = F.size(F.filter(F.split(F.col("abstract"), " "), lambda t: t != ""))
    counted = abstracts_with_year.select(
        "publication_year", F.when(F.col("abstract").isNotNull(), words).alias("n")
    )
    return counted.groupBy("publication_year").agg(
        F.count("n").cast("bigint").alias("abstracts"),
        F.sum("n").cast("bigint").alias("words"),
        F.max("n").cast("bigint").alias("max_words"),
    )


# Letters that lower-casing leaves alone but simple case folding maps to another one, such as the final sigma.
_FOLDED = {c: c.casefold() for c in map(chr, range(0x110000)) if c.lower() == c != c.casefold() and len(c.casefold()) == 1}


def simple_fold(text: Column) -> Column:
    """Comparison key that ignores case, letter by letter: the sharp s stays one letter."""
    lower = F.lower(text)
    folded = F.translate(lower, "".join(_FOLDED), "".join(_FOLDED.values()))
    return F.when(F.octet_length(lower) == F.char_length(lower), lower).otherwise(folded)  # ASCII has none of these letters


def abstract_term_search(abstracts: DataFrame, term: str) -> DataFrame:
    """Works rows whose abstract has ``term`` as a space-separated token, ignoring case.

    Rows without a match are dropped by ``explode`` and not by a filter, which
    the optimizer would push down and so rebuild every abstract again for it.
    """
    if not term or " " in term:
        raise ValueError("term must be one word without spaces")
    words = abstracts.select("work_id", F.split(simple_fold(F.col("abstract")), " ").alias("words"))
    hits = F.size("words") - F.size(F.array_remove("words", simple_fold(F.lit(term))))
    found = F.filter(F.array(hits.cast("bigint")), lambda n: n > 0)
    return words.select("work_id", F.explode(found).alias("occurrences"))


def institution_root_works(works: DataFrame) -> DataFrame:
    """Distinct works and institutions per top-level institution (last lineage element)."""
    authors = W.exploded(works.withColumnRenamed("id", "work_id"), ["work_id"], "authorships", W.AUTHORSHIPS, False)
    inst = authors.select("work_id", F.explode(F.col("elem.institutions")).alias("i")).where(F.col("i.id").isNotNull())
    rooted = inst.select(
        "work_id",
        F.col("i.id").alias("institution_id"),
        F.coalesce(F.try_element_at(F.col("i.lineage"), F.lit(-1)), F.col("i.id")).alias("root_institution_id"),
    )
    works_per = distinct_counts(rooted, ["root_institution_id"], "work_id")
    inst_per = distinct_counts(rooted, ["root_institution_id"], "institution_id", distinct_name="institutions")
    return works_per.join(inst_per, "root_institution_id").select("root_institution_id", "works", "institutions")


# ---------------------------------------------------------------- citation edges


def citations_received(edges: DataFrame, works: DataFrame) -> DataFrame:
    """Per cited id: distinct citing works, and whether the id is a works id."""
    cited = distinct_counts(edges, ["referenced_work_id"], "work_id", distinct_name="citing_works")
    ids = works.select(F.col("id").alias("referenced_work_id")).distinct().withColumn("__in", F.lit(True))
    return cited.join(ids, "referenced_work_id", "left").select(
        F.col("referenced_work_id").alias("work_id"),
        "citing_works",
        F.coalesce(F.col("__in"), F.lit(False)).alias("in_table"),
    )


def dangling_references(edges: DataFrame, works: DataFrame) -> DataFrame:
    """Cited ids that are not works ids, with their edges and distinct citing works."""
    cited = distinct_counts(
        edges.where(F.col("referenced_work_id").isNotNull()), ["referenced_work_id"], "work_id",
        distinct_name="citing_works", rows_name="citing_rows",
    )
    ids = works.select(F.col("id").alias("referenced_work_id"))
    return cited.join(ids, "referenced_work_id", "left_anti").select("referenced_work_id", "citing_rows", "citing_works")


def approx_top_cited_references(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Cited ids holding at least ``share`` of all citation edges, with their counts.

    Counts come from an aggregation combined map-side, so the shuffle carries
    one partial count per id and task; the counts are exact, which meets any
    error bound.
    """
    counts = edges.where(F.col("referenced_work_id").isNotNull()).groupBy("referenced_work_id").agg(
        F.count(F.lit(1)).alias("edges_estimate")
    )
    total = counts.agg(F.sum("edges_estimate")).first()[0] or 0
    return counts.where(F.col("edges_estimate") >= F.lit(share * total)).select(
        "referenced_work_id", F.col("edges_estimate").cast("bigint")
    )


def citation_age(edges: DataFrame, works: DataFrame) -> DataFrame:
    """Distinct citation edges by ``citing year - cited year`` (each id's earliest year).

    Edges are counted per ``(citing year, cited id)`` before the cited year is
    joined, so a much-cited id reaches the join as a handful of rows.
    """
    years = works.where(F.col("publication_year").isNotNull()).groupBy("id").agg(
        F.min("publication_year").alias("year")
    )
    pairs = edges.where(F.col("referenced_work_id").isNotNull()).select("work_id", "referenced_work_id").distinct()
    citing = pairs.join(years.withColumnRenamed("id", "work_id").withColumnRenamed("year", "citing_year"), "work_id")
    per_cited = citing.groupBy("citing_year", "referenced_work_id").agg(F.count(F.lit(1)).alias("n"))
    cited = per_cited.join(
        years.withColumnRenamed("id", "referenced_work_id").withColumnRenamed("year", "cited_year"), "referenced_work_id"
    )
    return cited.groupBy((F.col("citing_year") - F.col("cited_year")).alias("age")).agg(
        F.sum("n").cast("bigint").alias("edges")
    )
