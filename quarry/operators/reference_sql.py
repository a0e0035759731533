"""Reference SQL for DuckDB, as independent statements of what some jobs return.

Each constant computes, over tables registered as views under their names
(``works``, the lines tables, ``schema_specs``, ``snapshot_files``, ``prior_outputs``), the same
rows as the Spark job of the same purpose.  They serve as test oracles: the
SQL reads nested values with DuckDB's own JSON functions, so agreement checks
the Spark decoding as well as the aggregation.
"""

WORKS_BY_YEAR_TYPE_SQL = """
SELECT publication_year, type, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS works
FROM works GROUP BY ALL
"""

PUBLISHER_RETRACTIONS_SQL = """
SELECT publisher, w::BIGINT AS works, r::BIGINT AS retracted, r::DOUBLE / w AS retracted_share
FROM (
  SELECT publisher, count(DISTINCT id) AS w, count(DISTINCT id) FILTER (WHERE is_retracted) AS r
  FROM works GROUP BY publisher
)
"""

TOP_CITED_PER_YEAR_SQL = """
WITH best AS (
  SELECT id, publication_year, max(cited_by_count) AS c FROM works
  WHERE publication_year IS NOT NULL AND cited_by_count IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT publication_year,
         (row_number() OVER (PARTITION BY publication_year ORDER BY c DESC, id ASC))::INTEGER AS rank,
         id AS work_id, c AS cited_by_count
  FROM best
)
SELECT * FROM ranked WHERE rank <= 10
"""

DOI_CONFLICTS_SQL = """
WITH trimmed AS (
  SELECT id, lower(regexp_replace(doi, '^\\s+|\\s+$', '', 'g')) AS d FROM works WHERE doi IS NOT NULL
), keyed AS (
  SELECT id, CASE WHEN starts_with(d, 'https://doi.example/') THEN substr(d, 21) ELSE d END AS doi_norm
  FROM trimmed
)
SELECT doi_norm, count(DISTINCT id)::BIGINT AS works, count(*)::BIGINT AS rows
FROM keyed WHERE doi_norm <> '' GROUP BY doi_norm HAVING count(DISTINCT id) >= 2
"""

DUPLICATE_WORK_IDS_SQL = """
WITH per_id AS (
  SELECT id, count(*) AS rows, count(DISTINCT updated_date) AS versions FROM works
  GROUP BY id HAVING count(*) >= 2
), whole AS (
  SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM works) GROUP BY id
)
SELECT id, rows::BIGINT AS rows, versions::BIGINT AS versions, (rows - distinct_rows)::BIGINT AS exact_copies
FROM per_id JOIN whole USING (id)
"""

VALIDATE_SPECS_SQL = """
WITH checked AS (
  SELECT spec_name, position, field,
         CASE WHEN field IS NULL OR NOT regexp_full_match(field, '[a-zA-Z_][a-zA-Z0-9_]*') THEN 'name'
              WHEN type IS NULL OR type NOT IN ('str', 'int', 'float', 'bool', 'json') THEN 'type' END AS prob
  FROM schema_specs
)
SELECT spec_name, count(*)::BIGINT AS field_count, count(prob) = 0 AS is_valid,
       arg_min(field, position) FILTER (WHERE prob IS NOT NULL) AS first_bad_field,
       arg_min(prob, position) FILTER (WHERE prob IS NOT NULL) AS problem
FROM checked GROUP BY spec_name
"""

SNAPSHOT_FILE_INVENTORY_SQL = """
WITH seg AS (
  SELECT path, size_bytes, regexp_extract(path, '^[^/]+/([^/]+)/', 1) AS second FROM snapshot_files
)
SELECT path,
       regexp_extract(path, '^([^/]*)', 1) AS entity,
       CASE WHEN starts_with(second, 'updated_date=') THEN second END AS snapshot_partition,
       ends_with(path, '.gz') AS is_gz,
       ends_with(path, '.gz') AS read_single,
       ends_with(path, '.gz') AND regexp_full_match(path, '[^/]+/updated_date=[^/]+/[^/]+') AS read_partitioned,
       size_bytes
FROM seg
"""

WORK_IDS_SQL = """
SELECT id AS work_id, doi,
       json_extract_string(ids, '$.native') AS native_id,
       json_extract_string(ids, '$.doi') AS ids_doi,
       json_extract_string(ids, '$.mag') AS mag,
       json_extract_string(ids, '$.pmid') AS pmid,
       json_extract_string(ids, '$.pmcid') AS pmcid
FROM works
"""

# Citation edges with the NULL/[]/n rule: NULL or the text null gives no row, [] one NULL row.
_EDGES = """
edges AS (
  SELECT id AS work_id, publication_year,
         unnest(CASE WHEN json_array_length(referenced_works) = 0 THEN [NULL::VARCHAR]
                     ELSE json_extract_string(referenced_works, '$[*]') END) AS referenced_work_id
  FROM works WHERE referenced_works IS NOT NULL AND trim(referenced_works) <> 'null'
)
"""

WORK_REFERENCED_WORKS_SQL = "WITH " + _EDGES + "SELECT work_id, publication_year, referenced_work_id FROM edges"

CITATIONS_RECEIVED_SQL = "WITH " + _EDGES + """
SELECT referenced_work_id AS work_id, count(DISTINCT work_id)::BIGINT AS citing_works,
       referenced_work_id IN (SELECT id FROM works) AS in_table
FROM edges WHERE referenced_work_id IS NOT NULL GROUP BY referenced_work_id
"""

DANGLING_REFERENCES_SQL = "WITH " + _EDGES + """
SELECT referenced_work_id, count(*)::BIGINT AS citing_rows, count(DISTINCT work_id)::BIGINT AS citing_works
FROM edges WHERE referenced_work_id IS NOT NULL AND referenced_work_id NOT IN (SELECT id FROM works)
GROUP BY referenced_work_id
"""

CITATION_AGE_SQL = "WITH " + _EDGES + """,
years AS (SELECT id, min(publication_year) AS y FROM works WHERE publication_year IS NOT NULL GROUP BY id),
pairs AS (SELECT DISTINCT work_id, referenced_work_id FROM edges WHERE referenced_work_id IS NOT NULL)
SELECT (a.y - b.y)::BIGINT AS age, count(*)::BIGINT AS edges
FROM pairs JOIN years a ON a.id = pairs.work_id JOIN years b ON b.id = pairs.referenced_work_id
GROUP BY 1
"""

_COUNTS = """
counts AS (
  SELECT id AS work_id, publication_year,
         unnest(CASE WHEN json_array_length(counts_by_year) = 0
                     THEN [{'year': NULL::BIGINT, 'cited_by_count': NULL::BIGINT}]
                     ELSE json_transform(counts_by_year, '[{"year":"BIGINT","cited_by_count":"BIGINT"}]') END) AS e
  FROM works WHERE counts_by_year IS NOT NULL AND trim(counts_by_year) <> 'null'
)
"""

WORK_COUNTS_BY_YEAR_SQL = "WITH " + _COUNTS + """
SELECT work_id, publication_year, e.year AS count_year, e.cited_by_count AS cited_by_count FROM counts
"""

CITATIONS_BY_YEAR_TOTALS_SQL = "WITH " + _COUNTS + """,
per_work AS (
  SELECT work_id, e.year AS count_year, coalesce(max(e.cited_by_count), 0) AS c FROM counts
  WHERE work_id IS NOT NULL AND e.year IS NOT NULL GROUP BY ALL
)
SELECT count_year, sum(c)::BIGINT AS citations, count(*)::BIGINT AS works FROM per_work GROUP BY count_year
"""

FWCI_BY_FIELD_YEAR_SQL = """
SELECT json_extract_string(primary_topic, '$.field.display_name') AS primary_field_name, publication_year,
       count(*)::BIGINT AS rows, avg(fwci) AS mean_fwci
FROM works WHERE fwci IS NOT NULL GROUP BY ALL
"""

OA_STATUS_BY_YEAR_SQL = """
WITH base AS (SELECT id, publication_year, json_extract_string(open_access, '$.oa_status') AS oa_status FROM works),
by_status AS (SELECT publication_year, oa_status, count(DISTINCT id) AS works FROM base GROUP BY ALL),
per_year AS (SELECT publication_year, count(DISTINCT id) AS n FROM base GROUP BY ALL)
SELECT s.publication_year, s.oa_status, s.works::BIGINT AS works, s.works::DOUBLE / y.n AS share
FROM by_status s JOIN per_year y ON s.publication_year IS NOT DISTINCT FROM y.publication_year
"""

_AFFILIATIONS = """
authors AS (
  SELECT id AS work_id, publication_year,
         unnest(json_transform(authorships,
           '[{"author_position":"VARCHAR","is_corresponding":"BOOLEAN","author":{"id":"VARCHAR"},
              "institutions":[{"id":"VARCHAR","country_code":"VARCHAR"}]}]')) AS a
  FROM works WHERE authorships IS NOT NULL AND trim(authorships) <> 'null'
), insts AS (
  SELECT work_id, publication_year, unnest(a.institutions) AS i FROM authors
)
"""

INSTITUTION_COUNTRY_YEAR_WORKS_SQL = "WITH " + _AFFILIATIONS + """
SELECT i.country_code AS institution_country_code, publication_year, count(DISTINCT work_id)::BIGINT AS works
FROM insts WHERE i.id IS NOT NULL GROUP BY ALL
"""

AUTHOR_WORK_COUNTS_SQL = "WITH " + _AFFILIATIONS + """
SELECT a.author.id AS author_id,
       count(DISTINCT work_id)::BIGINT AS works,
       count(DISTINCT work_id) FILTER (WHERE a.author_position = 'first')::BIGINT AS first_author_works,
       count(DISTINCT work_id) FILTER (WHERE a.is_corresponding)::BIGINT AS corresponding_works
FROM authors WHERE a.author.id IS NOT NULL GROUP BY 1
"""

LATEST_PARTITION_SQL = """
SELECT regexp_extract(path, '^works/(updated_date=[^/]+)/[^/]+$', 1) AS snapshot_partition, count(*)::BIGINT AS records
FROM work_lines WHERE regexp_full_match(path, 'works/updated_date=[^/]+/[^/]+\\.gz')
GROUP BY 1 ORDER BY 1 DESC LIMIT 1
"""

WORKS_PARTITION_LINE_COUNTS_SQL = """
SELECT regexp_extract(path, '^works/(updated_date=[^/]+)/[^/]+$', 1) AS snapshot_partition, count(*)::BIGINT AS rows
FROM work_lines WHERE regexp_full_match(path, 'works/updated_date=[^/]+/[^/]+\\.gz') GROUP BY 1
"""

INGEST_ALL_ENTITIES_SQL = """
WITH lines AS (
  SELECT 'works' AS entity, path FROM work_lines
  UNION ALL SELECT entity, path FROM entity_lines
  UNION ALL SELECT entity, path FROM catalog_lines
)
SELECT entity, count(*)::BIGINT AS rows_written FROM lines
WHERE starts_with(path, entity || '/') AND ends_with(path, '.gz') GROUP BY entity
"""

INGEST_WORKS_RESUME_SQL = """
WITH parts AS (
  SELECT DISTINCT regexp_extract(path, '^works/([^/]+)/', 1) AS snapshot_partition FROM snapshot_files
  WHERE starts_with(regexp_extract(path, '^works/([^/]+)/', 1), 'updated_date=')
), done AS (
  SELECT DISTINCT snapshot_partition FROM prior_outputs WHERE job = 'ingest_works'
), lines AS (
  SELECT regexp_extract(path, '^works/(updated_date=[^/]+)/[^/]+$', 1) AS snapshot_partition, count(*) AS n
  FROM work_lines WHERE regexp_full_match(path, 'works/updated_date=[^/]+/[^/]+\\.gz') GROUP BY 1
)
SELECT p.snapshot_partition,
       CASE WHEN d.snapshot_partition IS NOT NULL THEN 'skipped' ELSE 'processed' END AS status,
       (CASE WHEN d.snapshot_partition IS NOT NULL THEN 0 ELSE coalesce(l.n, 0) END)::BIGINT AS rows_written
FROM parts p LEFT JOIN done d USING (snapshot_partition) LEFT JOIN lines l USING (snapshot_partition)
"""

RECORD_SIZE_GUARD_SQL = """
WITH lines AS (
  SELECT path, line_no, line FROM work_lines UNION ALL SELECT path, line_no, line FROM entity_lines
  UNION ALL SELECT path, line_no, line FROM catalog_lines
), sized AS (
  SELECT path, line_no, (strlen(line) - CASE WHEN ends_with(line, chr(13) || chr(10)) THEN 2
                                              WHEN ends_with(line, chr(10)) OR ends_with(line, chr(13)) THEN 1
                                              ELSE 0 END)::BIGINT AS bytes
  FROM lines WHERE ends_with(path, '.gz')
)
SELECT * FROM sized WHERE bytes > 10485760
"""

UPDATED_DATE_MISMATCH_SQL = """
WITH recs AS (
  SELECT regexp_extract(path, '^works/(updated_date=[^/]+)/[^/]+$', 1) AS snapshot_partition, path, line_no,
         json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.updated_date') AS updated_date,
         json_type(j, '$.updated_date') AS t
  FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM work_lines)
  WHERE regexp_full_match(path, 'works/updated_date=[^/]+/[^/]+\\.gz')
)
SELECT snapshot_partition, path, line_no, id, updated_date FROM recs
WHERE t = 'VARCHAR' AND substr(updated_date, 1, 10) <> substr(snapshot_partition, 14)
"""

SAMPLE_HEAD_SQL = """
WITH recs AS (
  SELECT regexp_extract(path, '^works/(updated_date=[^/]+)/[^/]+$', 1) AS p, path, line_no, line FROM work_lines
  WHERE regexp_full_match(path, 'works/updated_date=[^/]+/[^/]+\\.gz')
)
SELECT path, line_no, line FROM recs WHERE p = (SELECT max(p) FROM recs)
ORDER BY path, line_no LIMIT 1000
"""

SCHEMA_DRIFT_BY_PARTITION_SQL = """
WITH recs AS (
  SELECT regexp_extract(path, '^works/(updated_date=[^/]+)/[^/]+$', 1) AS p, line FROM work_lines
  WHERE regexp_full_match(path, 'works/updated_date=[^/]+/[^/]+\\.gz')
), keyed AS (SELECT p, unnest(json_keys(CASE WHEN json_valid(line) THEN line END)) AS field FROM recs)
SELECT field, min(p) AS first_partition, max(p) AS last_partition,
       count(DISTINCT p)::BIGINT AS partitions_present,
       (SELECT count(DISTINCT p) FROM recs)::BIGINT AS partitions_total,
       count(*)::BIGINT AS records_present
FROM keyed GROUP BY field
"""

_TOPICS = """
topics AS (
  SELECT id AS work_id, publication_year, json_extract_string(primary_topic, '$.id') AS primary_id,
         unnest(CASE WHEN json_array_length(topics) = 0
                     THEN [{'id': NULL::VARCHAR, 'display_name': NULL::VARCHAR, 'score': NULL::DOUBLE,
                            'subfield': {'display_name': NULL::VARCHAR}, 'field': {'display_name': NULL::VARCHAR},
                            'domain': {'display_name': NULL::VARCHAR}}]
                     ELSE json_transform(topics, '[{"id":"VARCHAR","display_name":"VARCHAR","score":"DOUBLE",
                            "subfield":{"display_name":"VARCHAR"},"field":{"display_name":"VARCHAR"},
                            "domain":{"display_name":"VARCHAR"}}]') END) AS t
  FROM works WHERE topics IS NOT NULL AND trim(topics) <> 'null'
)
"""

WORK_TOPICS_SQL = "WITH " + _TOPICS + """
SELECT work_id, t.id AS topic_id, t.display_name AS topic_display_name, t.score AS topic_score,
       t.subfield.display_name AS subfield, t.field.display_name AS field, t.domain.display_name AS domain
FROM topics
"""

TOPIC_YEAR_COUNTS_SQL = "WITH " + _TOPICS + """
SELECT t.id AS topic_id, publication_year, count(DISTINCT work_id)::BIGINT AS works,
       count(DISTINCT work_id) FILTER (WHERE primary_id = t.id)::BIGINT AS primary_works
FROM topics WHERE t.id IS NOT NULL GROUP BY ALL
"""

LICENSE_DISTRIBUTION_SQL = """
WITH locs AS (
  SELECT id AS work_id,
         unnest(CASE WHEN json_array_length(locations) = 0 THEN [{'license': NULL::VARCHAR, 'version': NULL::VARCHAR}]
                     ELSE json_transform(locations, '[{"license":"VARCHAR","version":"VARCHAR"}]') END) AS l
  FROM works WHERE locations IS NOT NULL AND trim(locations) <> 'null'
)
SELECT l.license AS license, l.version AS version, count(*)::BIGINT AS locations,
       count(DISTINCT work_id)::BIGINT AS works
FROM locs GROUP BY ALL
"""

SOURCE_SUMMARY_SQL = """
WITH base AS (
  SELECT id AS work_id, json_extract_string(primary_location, '$.source.id') AS source_id,
         json_extract(open_access, '$.is_oa')::BOOLEAN AS is_oa, cited_by_count
  FROM works
), per_work AS (
  SELECT source_id, work_id, max(coalesce(is_oa, false)::INT) AS oa, coalesce(max(cited_by_count), 0) AS c
  FROM base WHERE source_id IS NOT NULL GROUP BY ALL
)
SELECT source_id, count(*)::BIGINT AS works, sum(oa)::BIGINT AS oa_works, sum(c)::BIGINT AS citations
FROM per_work GROUP BY source_id
"""

IDENTIFIER_COVERAGE_SQL = """
WITH ids AS (
  SELECT id, publication_year,
         nullif(json_extract_string(ids, '$.doi'), '') AS d, nullif(json_extract_string(ids, '$.mag'), '') AS m,
         nullif(json_extract_string(ids, '$.pmid'), '') AS p, nullif(json_extract_string(ids, '$.pmcid'), '') AS c
  FROM works
)
SELECT publication_year, count(DISTINCT id)::BIGINT AS works,
       count(DISTINCT id) FILTER (WHERE d IS NOT NULL)::BIGINT AS with_doi,
       count(DISTINCT id) FILTER (WHERE m IS NOT NULL)::BIGINT AS with_mag,
       count(DISTINCT id) FILTER (WHERE p IS NOT NULL)::BIGINT AS with_pmid,
       count(DISTINCT id) FILTER (WHERE c IS NOT NULL)::BIGINT AS with_pmcid
FROM ids GROUP BY publication_year
"""

INSTITUTION_ROOT_WORKS_SQL = """
WITH authors AS (
  SELECT id AS work_id, unnest(json_transform(authorships, '[{"institutions":[{"id":"VARCHAR","lineage":["VARCHAR"]}]}]')) AS a
  FROM works WHERE authorships IS NOT NULL AND trim(authorships) <> 'null'
), insts AS (SELECT work_id, unnest(a.institutions) AS i FROM authors)
SELECT coalesce(i.lineage[-1], i.id) AS root_institution_id, count(DISTINCT work_id)::BIGINT AS works,
       count(DISTINCT i.id)::BIGINT AS institutions
FROM insts WHERE i.id IS NOT NULL GROUP BY 1
"""

WORK_BASE_SQL = """
SELECT id AS work_id, doi, publication_year, publication_date, language, type, cited_by_count, fwci,
       referenced_works_count, authors_count, institutions_distinct_count, countries_distinct_count,
       is_retracted, is_paratext, has_fulltext,
       json_extract_string(primary_topic, '$.id') AS primary_topic_id,
       json_extract_string(primary_topic, '$.display_name') AS primary_topic_name,
       json_extract(primary_topic, '$.score')::DOUBLE AS primary_topic_score,
       json_extract_string(primary_topic, '$.subfield.id') AS primary_subfield_id,
       json_extract_string(primary_topic, '$.subfield.display_name') AS primary_subfield_name,
       json_extract_string(primary_topic, '$.field.id') AS primary_field_id,
       json_extract_string(primary_topic, '$.field.display_name') AS primary_field_name,
       json_extract_string(primary_topic, '$.domain.id') AS primary_domain_id,
       json_extract_string(primary_topic, '$.domain.display_name') AS primary_domain_name,
       json_extract(open_access, '$.is_oa')::BOOLEAN AS is_oa,
       json_extract_string(open_access, '$.oa_status') AS oa_status,
       json_extract_string(open_access, '$.oa_url') AS oa_url,
       json_extract_string(primary_location, '$.raw_source_name') AS raw_source_name,
       json_extract_string(primary_location, '$.source.id') AS source_id,
       json_extract_string(primary_location, '$.source.display_name') AS source_name,
       json_extract_string(primary_location, '$.source.type') AS source_type,
       json_extract_string(primary_location, '$.source.issn_l') AS issn_l,
       json_extract_string(primary_location, '$.source.host_organization_name') AS host_organization_name
FROM works
"""

WORK_LOCATIONS_SQL = """
WITH locs AS (
  SELECT id AS work_id, publication_year,
         unnest(CASE WHEN json_array_length(locations) = 0 THEN [NULL::JSON]
                     ELSE json_extract(locations, '$[*]') END) AS l
  FROM works WHERE locations IS NOT NULL AND trim(locations) <> 'null'
)
SELECT work_id, publication_year,
       json_extract(l, '$.is_oa')::BOOLEAN AS is_oa, json_extract(l, '$.is_published')::BOOLEAN AS is_published,
       json_extract(l, '$.is_accepted')::BOOLEAN AS is_accepted,
       json_extract_string(l, '$.landing_page_url') AS landing_page_url, json_extract_string(l, '$.pdf_url') AS pdf_url,
       json_extract_string(l, '$.license') AS license, json_extract_string(l, '$.license_id') AS license_id,
       json_extract_string(l, '$.version') AS version, json_extract_string(l, '$.provenance') AS provenance,
       json_extract_string(l, '$.raw_source_name') AS raw_source_name,
       json_extract_string(l, '$.source.id') AS source_id, json_extract_string(l, '$.source.display_name') AS source_name,
       json_extract_string(l, '$.source.issn_l') AS issn_l, json_extract_string(l, '$.source.type') AS source_type,
       json_extract(l, '$.source.is_oa')::BOOLEAN AS source_is_oa,
       json_extract(l, '$.source.is_in_doaj')::BOOLEAN AS source_is_in_doaj,
       json_extract(l, '$.source.is_core')::BOOLEAN AS source_is_core,
       json_extract_string(l, '$.source.host_organization') AS source_host_organization,
       json_extract_string(l, '$.source.host_organization_name') AS source_host_organization_name
FROM locs
"""

WORK_AUTHOR_AFFILIATIONS_SQL = """
WITH authors AS (
  SELECT id AS work_id, doi, publication_year,
         unnest(CASE WHEN json_array_length(authorships) = 0 THEN [NULL::JSON]
                     ELSE json_extract(authorships, '$[*]') END) AS a
  FROM works WHERE authorships IS NOT NULL AND trim(authorships) <> 'null'
), insts AS (
  SELECT *, unnest(CASE WHEN coalesce(json_array_length(json_extract(a, '$.institutions')), 0) = 0 THEN [NULL::JSON]
                        ELSE json_extract(a, '$.institutions[*]') END) AS i
  FROM authors
)
SELECT work_id, doi, publication_year,
       json_extract_string(a, '$.author_position') AS author_position,
       json_extract_string(a, '$.raw_author_name') AS raw_author_name,
       json_extract_string(a, '$.author.id') AS author_id,
       json_extract_string(a, '$.author.display_name') AS author_display_name,
       json_extract_string(a, '$.author.orcid') AS orcid,
       json_extract(a, '$.is_corresponding')::BOOLEAN AS is_corresponding,
       CASE WHEN coalesce(json_type(a, '$.countries'), 'NULL') = 'NULL' THEN NULL
            ELSE array_to_string(json_extract_string(a, '$.countries[*]'), ', ') END AS countries,
       CASE WHEN coalesce(json_type(a, '$.raw_affiliation_strings'), 'NULL') = 'NULL' THEN NULL
            ELSE array_to_string(json_extract_string(a, '$.raw_affiliation_strings[*]'), ' | ') END AS raw_affiliation_strings,
       json_extract_string(i, '$.id') AS institution_id,
       json_extract_string(i, '$.display_name') AS institution_display_name,
       json_extract_string(i, '$.ror') AS institution_ror,
       json_extract_string(i, '$.country_code') AS institution_country_code,
       json_extract_string(i, '$.type') AS institution_type,
       CASE WHEN coalesce(json_type(i, '$.lineage'), 'NULL') = 'NULL' THEN NULL
            ELSE array_to_string(json_extract_string(i, '$.lineage[*]'), ', ') END AS institution_lineage
FROM insts
"""

WORK_AUTHOR_FIRST_INSTITUTION_SQL = """
WITH authors AS (
  SELECT id AS work_id, doi, publication_year, unnest(json_extract(authorships, '$[*]')) AS a
  FROM works WHERE authorships IS NOT NULL AND trim(authorships) <> 'null'
)
SELECT work_id, doi, publication_year,
       json_extract_string(a, '$.author_position') AS author_position,
       json_extract_string(a, '$.raw_author_name') AS raw_author_name,
       json_extract_string(a, '$.author.id') AS author_id,
       json_extract_string(a, '$.author.display_name') AS author_display_name,
       json_extract_string(a, '$.author.orcid') AS orcid,
       json_extract(a, '$.is_corresponding')::BOOLEAN AS is_corresponding,
       CASE WHEN coalesce(json_type(a, '$.countries'), 'NULL') = 'NULL' THEN NULL
            ELSE json_extract(a, '$.countries')::VARCHAR END AS countries,
       json_extract_string(a, '$.institutions[0].id') AS first_institution_id,
       json_extract_string(a, '$.institutions[0].display_name') AS first_institution_display_name,
       json_extract_string(a, '$.institutions[0].ror') AS first_institution_ror,
       json_extract_string(a, '$.institutions[0].country_code') AS first_institution_country_code,
       json_extract_string(a, '$.institutions[0].type') AS first_institution_type
FROM authors
"""

COAUTHOR_PAIRS_SQL = """
WITH members AS (
  SELECT DISTINCT id AS work_id, json_extract_string(a, '$.author.id') AS m
  FROM (SELECT id, unnest(json_extract(authorships, '$[*]')) AS a FROM works
        WHERE authorships IS NOT NULL AND trim(authorships) <> 'null')
  WHERE json_extract_string(a, '$.author.id') IS NOT NULL
)
SELECT x.m AS author_a, y.m AS author_b, count(*)::BIGINT AS works
FROM members x JOIN members y ON x.work_id = y.work_id AND x.m < y.m GROUP BY 1, 2
"""

COUNTRY_COLLABORATION_PAIRS_SQL = "WITH " + _AFFILIATIONS + """,
members AS (SELECT DISTINCT work_id, i.country_code AS m FROM insts WHERE i.country_code IS NOT NULL)
SELECT x.m AS country_a, y.m AS country_b, count(*)::BIGINT AS works
FROM members x JOIN members y ON x.work_id = y.work_id AND x.m < y.m GROUP BY 1, 2
"""

# Query name -> reference SQL, for the jobs these statements describe.
BY_QUERY = {
    "works_by_year_type": WORKS_BY_YEAR_TYPE_SQL,
    "publisher_retractions": PUBLISHER_RETRACTIONS_SQL,
    "top_cited_per_year": TOP_CITED_PER_YEAR_SQL,
    "doi_conflicts": DOI_CONFLICTS_SQL,
    "duplicate_work_ids": DUPLICATE_WORK_IDS_SQL,
    "validate_specs": VALIDATE_SPECS_SQL,
    "snapshot_file_inventory": SNAPSHOT_FILE_INVENTORY_SQL,
    "work_ids": WORK_IDS_SQL,
    "work_referenced_works": WORK_REFERENCED_WORKS_SQL,
    "citations_received": CITATIONS_RECEIVED_SQL,
    "dangling_references": DANGLING_REFERENCES_SQL,
    "citation_age": CITATION_AGE_SQL,
    "work_counts_by_year": WORK_COUNTS_BY_YEAR_SQL,
    "citations_by_year_totals": CITATIONS_BY_YEAR_TOTALS_SQL,
    "fwci_by_field_year": FWCI_BY_FIELD_YEAR_SQL,
    "oa_status_by_year": OA_STATUS_BY_YEAR_SQL,
    "institution_country_year_works": INSTITUTION_COUNTRY_YEAR_WORKS_SQL,
    "author_work_counts": AUTHOR_WORK_COUNTS_SQL,
    "latest_partition": LATEST_PARTITION_SQL,
    "ingest_all_entities": INGEST_ALL_ENTITIES_SQL,
    "ingest_works_resume": INGEST_WORKS_RESUME_SQL,
    "record_size_guard": RECORD_SIZE_GUARD_SQL,
    "updated_date_mismatch": UPDATED_DATE_MISMATCH_SQL,
    "sample_head": SAMPLE_HEAD_SQL,
    "schema_drift_by_partition": SCHEMA_DRIFT_BY_PARTITION_SQL,
    "work_topics": WORK_TOPICS_SQL,
    "topic_year_counts": TOPIC_YEAR_COUNTS_SQL,
    "license_distribution": LICENSE_DISTRIBUTION_SQL,
    "source_summary": SOURCE_SUMMARY_SQL,
    "identifier_coverage": IDENTIFIER_COVERAGE_SQL,
    "institution_root_works": INSTITUTION_ROOT_WORKS_SQL,
    "work_base": WORK_BASE_SQL,
    "work_locations": WORK_LOCATIONS_SQL,
    "work_author_affiliations": WORK_AUTHOR_AFFILIATIONS_SQL,
    "work_author_first_institution": WORK_AUTHOR_FIRST_INSTITUTION_SQL,
    "coauthor_pairs": COAUTHOR_PAIRS_SQL,
    "country_collaboration_pairs": COUNTRY_COLLABORATION_PAIRS_SQL,
}
