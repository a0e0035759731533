"""Session-level helpers: where jobs write, and the settings the JSON handling needs."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate or output tables without an explicit
    path put them under this folder, which every executor can reach.  When
    the setting is absent (a local session, as in tests) a private folder is
    created once and registered as the checkpoint folder, so later calls in
    the same session agree.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        base = tempfile.mkdtemp(prefix="quarry-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", base)
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/quarry/{job}-{uuid.uuid4().hex[:12]}"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Let ``parse_json`` accept objects with a repeated key (the last one wins).

    Repeated keys are valid JSON and the typed decoder already keeps the last
    value, so the variant parser is aligned with it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
