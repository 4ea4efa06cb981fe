"""Profiles that guide a cleanup: key catalogues, sizes, heavy owners, autoload weight.

All aggregations combine map-side before the shuffle; top-k reports use a bounded
sort (TakeOrderedAndProject) with a tie-breaker, never a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepkit.functions.rows import literal_rows
from sweepkit.functions.sizes import autoload_status, item_size_label, kilobytes, total_size_label
from sweepkit.functions.text import byte_length, contains_ci
from sweepkit.sources.site import Site

# Autoload flag values that mean "load on every page". Others ('no', 'off',
# 'auto-off', '', 'YES') do not.
AUTOLOAD_ON = ("yes", "on", "1", "true", "auto", "auto-on", "auto-update")

# Attribute tables by scope, with their owner column. Comment attributes are never
# part of a scope.
SCOPE_TABLES = {
    "post": ("postmeta",),
    "term": ("termmeta",),
    "user": ("usermeta",),
    "all": ("postmeta", "termmeta", "usermeta"),
}
OWNER_COLUMNS = {"postmeta": "post_id", "commentmeta": "comment_id", "termmeta": "term_id",
                 "usermeta": "user_id"}


class ScopeError(ValueError):
    """An unknown attribute scope."""


def scope_tables(site: Site, scope: str) -> list[str]:
    if scope not in SCOPE_TABLES:
        raise ScopeError(f"unknown scope {scope!r}; expected one of {sorted(SCOPE_TABLES)}")
    return [t for t in SCOPE_TABLES[scope] if site.has(t)]


def key_catalog(site: Site, scope: str = "post") -> DataFrame:
    """Sorted distinct attribute keys over the scope's tables; NULL kept as one row."""
    keys = None
    for t in scope_tables(site, scope):
        k = site[t].select("meta_key")
        keys = k if keys is None else keys.unionByName(k)
    if keys is None:
        return literal_rows(site.spark, [], "meta_key string")
    return keys.distinct().orderBy("meta_key")


def key_search(site: Site, scope: str, text: str) -> DataFrame:
    """Catalog keys whose lower-case form contains the lower-case `text`; NULL never
    matches. The filter runs before the distinct."""
    keys = None
    for t in scope_tables(site, scope):
        k = site[t].select("meta_key").where(F.col("meta_key").isNotNull() &
                                             contains_ci("meta_key", text))
        keys = k if keys is None else keys.unionByName(k)
    if keys is None:
        return literal_rows(site.spark, [], "meta_key string")
    return keys.distinct().orderBy("meta_key")


def key_profile(site: Site, tables: Sequence[str] = ("postmeta", "commentmeta", "usermeta")) -> DataFrame:
    """Per table and key: rows, distinct owners, value bytes and NULL values."""
    out = None
    for t in tables:
        if not site.has(t):
            continue
        owner = OWNER_COLUMNS[t]
        p = site[t].groupBy("meta_key").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(owner).alias("n_owners"),
            F.coalesce(F.sum(byte_length("meta_value")), F.lit(0)).cast("bigint").alias("value_bytes"),
            F.count_if(F.col("meta_value").isNull()).cast("bigint").alias("n_null_values"))
        p = p.select(F.lit(t).alias("table_name"), "meta_key", "n_rows", "n_owners",
                     "value_bytes", "n_null_values")
        out = p if out is None else out.unionByName(p)
    return out


def value_size_quantiles(site: Site, accuracy: int = 10000) -> DataFrame:
    """Per table: number of non-NULL values, p50/p90/p99 and max of their byte sizes.

    Quantiles come from Spark's mergeable percentile sketch (relative rank error
    1/accuracy), computed per partition and merged, so no table's values are sorted
    or gathered in one place. n_values and max_bytes are exact.
    """
    sources = [("postmeta", "meta_value"), ("commentmeta", "meta_value"),
               ("usermeta", "meta_value"), ("site_options", "option_value")]
    out = None
    for t, col in sources:
        if not site.has(t):
            continue
        sizes = site[t].select(byte_length(col).alias("b")).where(F.col("b").isNotNull())
        q = F.percentile_approx("b", [0.5, 0.9, 0.99], accuracy)
        a = sizes.agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"),
                      F.max("b").cast("bigint").alias("max_bytes"))
        a = a.select(F.lit(t).alias("table_name"), "n_values",
                     F.col("q")[0].cast("bigint").alias("p50"),
                     F.col("q")[1].cast("bigint").alias("p90"),
                     F.col("q")[2].cast("bigint").alias("p99"), "max_bytes")
        out = a if out is None else out.unionByName(a)
    return out


def heavy_owners(meta: DataFrame, parents: DataFrame, owner: str = "post_id",
                 parent_key: str = "ID", k: int = 10) -> DataFrame:
    """The k owners with the most attribute rows (ties by owner id), with value bytes,
    distinct keys and whether the owner exists. The existence check joins only the k
    winners, broadcast (at most k rows)."""
    g = meta.where(F.col(owner).isNotNull()).groupBy(owner).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(byte_length("meta_value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.countDistinct("meta_key").alias("n_keys"))
    top = g.orderBy(F.desc("n_rows"), F.asc(owner)).limit(k)
    found = parents.select(F.col(parent_key).alias("__pk")) \
        .join(F.broadcast(top.select(F.col(owner).alias("__o"))), F.col("__pk") == F.col("__o"),
              "left_semi").distinct().withColumn("post_exists", F.lit(True))
    flagged = top.join(F.broadcast(found), top[owner] == found["__pk"], "left")
    return flagged.select(owner, "n_rows", "value_bytes", "n_keys",
                          F.coalesce(F.col("post_exists"), F.lit(False)).alias("post_exists")) \
        .orderBy(F.desc("n_rows"), F.asc(owner))


def autoloaded(options: DataFrame) -> DataFrame:
    return options.where(F.col("autoload").isin(list(AUTOLOAD_ON)))


def autoload_summary(options: DataFrame) -> DataFrame:
    """Count and bytes of autoloaded options, rounded KB, size label and status."""
    a = autoloaded(options).agg(
        F.count(F.lit(1)).alias("n_options"),
        F.coalesce(F.sum(byte_length("option_value")), F.lit(0)).cast("bigint").alias("size_bytes"))
    a = a.withColumn("size_kb", kilobytes("size_bytes"))
    return a.select("n_options", "size_bytes", "size_kb",
                    total_size_label("size_kb").alias("size_label"),
                    autoload_status("size_kb").alias("status"))


def autoload_largest(options: DataFrame, k: int = 10) -> DataFrame:
    """The k largest autoloaded options by bytes, ties by name, with a size label."""
    s = autoloaded(options).select("option_name", byte_length("option_value").cast("bigint")
                                   .alias("size_bytes"))
    top = s.orderBy(F.desc_nulls_last("size_bytes"), F.asc("option_name")).limit(k)
    return top.select("option_name", "size_bytes", item_size_label("size_bytes").alias("size_label"))


def option_search(options: DataFrame, search: str = "", limit: int = 500) -> DataFrame:
    """The first `limit` option names in binary order containing `search` (ignoring
    case, '%' and '_' literal), each with the unfiltered option count."""
    total = options.select(F.count(F.lit(1))).scalar()
    hits = options.select("option_name")
    if search:
        hits = hits.where(contains_ci("option_name", search))
    top = hits.orderBy("option_name").limit(limit)
    return top.select("option_name", total.cast("bigint").alias("total"))


def revisions(posts: DataFrame, post_type: str = "revision") -> DataFrame:
    return posts.agg(F.count_if(F.col("post_type") == post_type).cast("bigint").alias("revisions"))
