"""Shared parameters and locations of the ready-made jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.sources.schemas import REQUIRED_TABLES, TABLE_SCHEMAS
from sweepkit.sources.site import Site, load_site
from sweepkit.sources.snapshots import RunFolder, run_id_for, shared_root

# The run's clock and switches: 2025-07-01 00:00:00 UTC, a shop site, not multisite,
# local time Europe/Paris.
DEFAULT_CONFIG = SweepConfig()

# Hooks with a registered handler on this site.
SITE_HANDLERS = ("shop_cleanup_sessions", "shop_scheduled_sales", "mailer_queue_run",
                 "backup_run_daily", "sitemap_ping", "cache_purge_expired",
                 "forms_digest_send", "stats_rollup_hourly")


def site_for(spark: SparkSession, site_dir: str, file_info: bool = False,
             term_attributes: bool = False) -> Site:
    """The site's tables. Some passes and the health report leave term attributes alone; jobs
    about them ask for those tables."""
    required = tuple(t for t in REQUIRED_TABLES if term_attributes or t not in ("terms", "termmeta"))
    return load_site(spark, site_dir, required=required, file_info=file_info)


def site_digest(site_dir: str) -> str:
    return hashlib.sha1(site_dir.rstrip("/").encode()).hexdigest()[:12]


def input_state(spark: SparkSession, site_dir: str) -> str:
    """A digest of the path, size and modification time of every file of the site."""
    if site_dir.startswith("catalog:"):
        site, files = load_site(spark, site_dir, required=(), optional=tuple(TABLE_SCHEMAS)), None
        for table in filter(site.has, TABLE_SCHEMAS):
            own = site[table].select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("length"),
                                     F.col("_metadata.file_modification_time").alias("modificationTime")).distinct()
            files = own if files is None else files.unionByName(own)
        return _digest(files) if files is not None else ""
    return _digest(spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(site_dir.rstrip("/")))


def _digest(files: DataFrame) -> str:
    one = F.xxhash64("path", "length", F.col("modificationTime").cast("double")).cast("decimal(38,0)")
    return "{}-{}".format(*files.agg(F.count("*"), F.sum(one)).first())


def run_for(spark: SparkSession, job: str, site_dir: str, cfg: SweepConfig, *params) -> RunFolder:
    """The run folder of `job` on this site with these parameters. A restart on
    unchanged tables resumes it; changed tables make a new run."""
    state = input_state(spark, site_dir)
    return RunFolder(spark, run_id_for(spark, job, site_dir.rstrip("/"), state, cfg, *params))


def stream_run(spark: SparkSession, job: str, site_dir: str) -> RunFolder:
    """The folder of a stream over this site, whose checkpoint says which files it has read."""
    return RunFolder(spark, run_id_for(spark, job, site_dir.rstrip("/")))


def audit_path(spark: SparkSession, site_dir: str) -> str:
    """The site's audit table."""
    return f"{shared_root(spark)}/audit/{site_digest(site_dir)}/audit_log"


def audit_details_path(spark: SparkSession, site_dir: str) -> str:
    return f"{shared_root(spark)}/audit/{site_digest(site_dir)}/audit_details"
