"""Read-only reports: site scan, health, duplicates, sizes, keys and options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.jobs.common import DEFAULT_CONFIG, site_for
from sweepkit.operators import dedup, profile
from sweepkit.operators.sizing import reporting
from sweepkit.plans.health import health_report as build_health_report
from sweepkit.sources.site import site_scan as scan


@reporting
def site_scan(spark: SparkSession, site_dir: str) -> DataFrame:
    """Load and validate the site's tables; row count per table."""
    return scan(site_for(spark, site_dir, term_attributes=True))


@reporting
def health_report(spark: SparkSession, site_dir: str) -> DataFrame:
    """Rows each cleanup rule would touch, counted on the untouched snapshot."""
    return build_health_report(site_for(spark, site_dir), DEFAULT_CONFIG)


@reporting
def duplicate_member_counts(spark: SparkSession, site_dir: str) -> DataFrame:
    """Per attribute table: duplicate groups, rows in them, rows a cleanup removes."""
    s = site_for(spark, site_dir)
    out = None
    for table, owner, id_col in (("postmeta", "post_id", "meta_id"),
                                 ("commentmeta", "comment_id", "meta_id"),
                                 ("usermeta", "user_id", "umeta_id")):
        st = dedup.duplicate_stats(s[table], [owner, "meta_key", "meta_value"], id_col)
        st = st.select(F.lit(table).alias("table_name"), "groups", "members", "removable")
        out = st if out is None else out.unionByName(st)
    return out


@reporting
def revisions(spark: SparkSession, site_dir: str) -> DataFrame:
    return profile.revisions(site_for(spark, site_dir)["posts"])


@reporting
def autoload_summary(spark: SparkSession, site_dir: str) -> DataFrame:
    return profile.autoload_summary(site_for(spark, site_dir)["site_options"])


@reporting
def autoload_top10(spark: SparkSession, site_dir: str) -> DataFrame:
    return profile.autoload_largest(site_for(spark, site_dir)["site_options"], 10)


@reporting
def option_search(spark: SparkSession, site_dir: str, search: str = "dirsize") -> DataFrame:
    """The option browser filtered by 'dirsize'."""
    return profile.option_search(site_for(spark, site_dir)["site_options"], search, 500)


@reporting
def meta_key_catalog(spark: SparkSession, site_dir: str, scope: str = "all") -> DataFrame:
    return profile.key_catalog(site_for(spark, site_dir), scope)


@reporting
def meta_key_search(spark: SparkSession, site_dir: str, scope: str = "all",
                    text: str = "COL") -> DataFrame:
    return profile.key_search(site_for(spark, site_dir), scope, text)


@reporting
def meta_key_profile(spark: SparkSession, site_dir: str) -> DataFrame:
    return profile.key_profile(site_for(spark, site_dir))


@reporting
def meta_value_size_quantiles(spark: SparkSession, site_dir: str) -> DataFrame:
    return profile.value_size_quantiles(site_for(spark, site_dir))


@reporting
def attribute_heavy_owners(spark: SparkSession, site_dir: str, k: int = 10) -> DataFrame:
    s = site_for(spark, site_dir)
    return profile.heavy_owners(s["postmeta"], s["posts"], "post_id", "ID", k)
