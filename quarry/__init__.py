"""quarry: Spark jobs that turn scholarly-metadata snapshots into analysis-ready tables.

A snapshot is a folder tree of gzipped newline-delimited JSON files, one folder per
entity and, inside it, one ``updated_date=YYYY-MM-DD`` folder per partition.  The
package covers three kinds of work:

* profiling raw records: field frequencies, JSON type labels, inferred spec types,
  drift against a declared spec (:mod:`quarry.operators.profile`);
* ingesting any entity under a declared spec into typed Parquet, as one table or
  one output per partition, resumable and streamable (:mod:`quarry.operators.ingest`,
  :mod:`quarry.plans.ingest_jobs`, :mod:`quarry.streaming`);
* deriving flat tables from ingested works: authorships, topics, citations,
  yearly counts, locations, identifiers and abstracts rebuilt from inverted
  indexes (:mod:`quarry.operators.works`), plus analytics over them.

Every transform is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function
built from Spark SQL expressions, so Catalyst prunes columns, pushes filters to
the Parquet scan and keeps the work inside whole-stage code generation.
"""

__all__ = ["catalog", "session"]
