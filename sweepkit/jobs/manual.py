"""Manual actions an administrator requests: delete attribute keys, delete options,
switch autoload off, delete scheduled events. Each validates the request, writes new
snapshots of the tables it changes, and appends an audit row (mode MANUAL) after the
writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.functions.rows import literal_rows
from sweepkit.jobs.common import (DEFAULT_CONFIG, SITE_HANDLERS, audit_details_path, audit_path,
                                  run_for, site_for)
from sweepkit.operators import integrity, registry
from sweepkit.operators.audit import append_audit, append_details
from sweepkit.operators.profile import scope_tables
from sweepkit.operators.purge import SelectionError, validate_selection
from sweepkit.operators.storage import tag_by_key
from sweepkit.operators.sizing import reporting, writing
from sweepkit.plans.passes import tag_rule, tag_rules
from sweepkit.plans.rules import RULES
from sweepkit.sources.site import Site

# The key deletion request of this site: keys in every attribute scope.
DEFAULT_SCOPE = "all"
DEFAULT_KEYS = ("color", "legacy_field", "Größe", "absent_key")
DEFAULT_OPTION_NAMES = ("template", "permalink_structure", "absent_option")
DEFAULT_AUTOLOAD_NAMES = ("siteurl", "cron", "absent_option")
# Every rule an administrator can run by hand, in the order of the cleanup page.
MANUAL_RULES = ("orphan_postmeta", "duplicated_postmeta", "oembed_postmeta", "orphan_commentmeta",
                "duplicated_commentmeta", "trashed_comments", "orphan_termmeta", "duplicated_termmeta",
                "orphan_term_relationships", "orphan_usermeta", "duplicated_usermeta", "expired_transients",
                "orphan_transient_timeouts", "orphaned_variations", "dirsize_cache")
MAX_KEYS = 50
MAX_AUTOLOAD = 15


def key_matches(site: Site, scope: str, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Per table of the scope, the rows whose meta_key equals one of `keys` exactly."""
    keys = validate_selection(keys, MAX_KEYS, "keys")
    return {t: site[t].where(F.col("meta_key").isin(keys)) for t in scope_tables(site, scope)}


def key_delete_counts(site: Site, scope: str, keys: Sequence[str]) -> DataFrame:
    """Rows removed per key, summed over the scope's tables; keys without a match left out."""
    parts = [df.select("meta_key") for df in key_matches(site, scope, keys).values()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("meta_key").agg(F.count(F.lit(1)).alias("n_deleted"))


@reporting
def meta_key_delete_counts(spark: SparkSession, site_dir: str) -> DataFrame:
    return key_delete_counts(site_for(spark, site_dir), DEFAULT_SCOPE, DEFAULT_KEYS)


def delete_keys(spark: SparkSession, site_dir: str, scope: str, keys: Sequence[str],
                cfg: SweepConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame, int | None]:
    """Remove every row carrying one of `keys` in the scope's tables.

    Returns (per table and key counts, audit detail rows, the audit seq or None).
    """
    site = site_for(spark, site_dir)
    matches = key_matches(site, scope, keys)
    run = run_for(spark, "delete_meta_keys", site_dir, cfg, scope, tuple(keys))
    per_table = None
    wanted = list(dict.fromkeys(keys))
    for table in matches:
        tagged = site[table].withColumn(
            "removed_by", F.when(F.col("meta_key").isin(wanted), F.lit("custom_fields"))
            .otherwise(F.lit("kept")))
        run.write_tagged(table, tagged)
        removed = run.tagged(table).where(F.col("removed_by") == "custom_fields")
        c = removed.groupBy("meta_key").agg(F.count(F.lit(1)).alias("n_deleted")) \
            .select(F.lit(table).alias("table_name"), "meta_key", "n_deleted")
        per_table = c if per_table is None else per_table.unionByName(c)
    total = per_table.agg(F.coalesce(F.sum("n_deleted"), F.lit(0))).first()[0]
    seq = None
    details = literal_rows(spark, [], "site_id bigint, logged_at timestamp_ntz, seq bigint, item string, n bigint")
    if total > 0:
        rows = append_audit(spark, audit_path(spark, site_dir), cfg.site_id, cfg.as_of, "MANUAL",
                            [("custom_fields", total, 0)], run.run_id)
        seq = rows.first()["seq"]
        counts = per_table.groupBy("meta_key").agg(F.sum("n_deleted").alias("n")) \
            .select(F.col("meta_key").alias("item"), "n")
        details = append_details(spark, audit_details_path(spark, site_dir), cfg.site_id, cfg.as_of,
                                 seq, counts, run.run_id)
    return per_table, details, seq


@writing
def delete_meta_keys(spark: SparkSession, site_dir: str) -> DataFrame:
    """Delete the requested attribute keys in every scope; rows removed per table and key."""
    per_table, _, _ = delete_keys(spark, site_dir, DEFAULT_SCOPE, DEFAULT_KEYS)
    return per_table


@writing
def audit_details(spark: SparkSession, site_dir: str) -> DataFrame:
    """The detail rows of the key deletion request: one per key with its count."""
    _, details, _ = delete_keys(spark, site_dir, DEFAULT_SCOPE, DEFAULT_KEYS)
    return details


@writing
def delete_options(spark: SparkSession, site_dir: str,
                   names: Sequence[str] = DEFAULT_OPTION_NAMES,
                   cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Delete up to 50 named options; the removed rows (option_id, option_name)."""
    names = validate_selection(names, MAX_KEYS, "options")
    site = site_for(spark, site_dir)
    run = run_for(spark, "delete_options", site_dir, cfg, tuple(names))
    tagged = site["site_options"].withColumn(
        "removed_by", F.when(F.col("option_name").isin(names), F.lit("wp_options")).otherwise(F.lit("kept")))
    run.write_tagged("site_options", tagged)
    removed = run.tagged("site_options").where(F.col("removed_by") == "wp_options") \
        .select("option_id", "option_name")
    n = removed.count()
    if n > 0:
        append_audit(spark, audit_path(spark, site_dir), cfg.site_id, cfg.as_of, "MANUAL",
                     [("wp_options", n, 0)], run.run_id)
    return removed


@writing
def disable_autoload(spark: SparkSession, site_dir: str,
                     names: Sequence[str] = DEFAULT_AUTOLOAD_NAMES,
                     cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Set autoload to 'no' on up to 15 named options; names requested and rows changed."""
    names = validate_selection(names, MAX_AUTOLOAD, "options")
    site = site_for(spark, site_dir)
    run = run_for(spark, "disable_autoload", site_dir, cfg, tuple(names))
    opts = site["site_options"]
    hit = F.col("option_name").isin(names)
    changed = hit & ~F.coalesce(F.col("autoload") == "no", F.lit(False))
    n_changed = opts.where(changed).count()
    run.write_once("site_options", opts.withColumn(
        "autoload", F.when(hit, F.lit("no")).otherwise(F.col("autoload"))))
    append_audit(spark, audit_path(spark, site_dir), cfg.site_id, cfg.as_of, "MANUAL",
                 [("wp_options_autoload", len(names), 0)], run.run_id)
    return literal_rows(spark, [(len(names), n_changed)], "requested bigint, changed bigint")


@writing
def delete_cron_events(spark: SparkSession, site_dir: str, confirmed: bool = True,
                       selected: Sequence[tuple[str, int]] | None = None,
                       cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Remove every event of the selected (hook, run time) pairs, whatever its key or
    arguments, and rewrite the registry option without them. At most 50 pairs may be
    selected; without a selection the 50 earliest orphan pairs go."""
    max_pairs = 50
    if not confirmed:
        raise PermissionError("deleting scheduled events needs confirmation")
    site = site_for(spark, site_dir)
    opts = site["site_options"]
    events = registry.flatten_events(opts)
    orphans = registry.unhandled_events(events, SITE_HANDLERS, cfg.timezone)
    if selected is None:
        pairs = registry.select_pairs(orphans, max_pairs)
    else:
        pairs = literal_rows(spark, sorted({(hook, at) for hook, at in selected if hook and at}), "hook string, run_at bigint")
    n_pairs = pairs.count()
    if n_pairs == 0:
        raise SelectionError("no events selected")
    if n_pairs > max_pairs:
        raise SelectionError(f"at most {max_pairs} events per request")
    run = run_for(spark, "delete_cron_events", site_dir, cfg, selected)
    removed_path = run.write_once("removed_events",
                                  registry.events_of_pairs(events, pairs, max_pairs)
                                  .select("run_at", "hook", "event_key"))
    removed = spark.read.parquet(removed_path)
    rebuilt = registry.rebuild_registry(opts, removed)
    new_value = rebuilt.select("option_value").scalar()
    is_reg = F.col("option_name") == registry.REGISTRY_OPTION
    snapshot = opts.withColumn("option_value", F.when(is_reg, new_value).otherwise(F.col("option_value")))
    run.write_once("site_options", snapshot)
    n = removed.count()
    if n > 0:
        append_audit(spark, audit_path(spark, site_dir), cfg.site_id, cfg.as_of, "MANUAL",
                     [("cron_orphans", n, 0)], run.run_id)
    return removed


@reporting
def cron_flatten(spark: SparkSession, site_dir: str) -> DataFrame:
    """The scheduler registry as one row per event."""
    return registry.flatten_events(site_for(spark, site_dir)["site_options"])


@reporting
def cron_orphans(spark: SparkSession, site_dir: str) -> DataFrame:
    """Scheduled events with no handler, not protected, with local next-run time."""
    events = registry.flatten_events(site_for(spark, site_dir)["site_options"])
    return registry.unhandled_events(events, SITE_HANDLERS, DEFAULT_CONFIG.timezone)


@writing
def run_rule(spark: SparkSession, site_dir: str, rule: str = "dirsize_cache",
             cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Remove the rows of one chosen rule, write the new snapshots and append one audit
    row. Returns rule, table_name, n_deleted and n_cascaded."""
    if rule not in RULES:
        raise SelectionError(f"no rule named {rule!r}")
    site = site_for(spark, site_dir, term_attributes=True)
    if not site.has(RULES[rule].table):
        raise SelectionError(f"rule {rule!r} needs the table {RULES[rule].table!r}")
    run = run_for(spark, "run_rule", site_dir, cfg, rule)
    tagged = tag_rule(site, cfg, rule)
    removed = {}
    for table in tagged.tables.touched:
        run.write_tagged(table, tagged.tables.finished(table))
        removed[table] = run.tagged(table).where(F.col("removed_by") == rule).count()
    n = removed.pop(RULES[rule].table)
    append_audit(spark, audit_path(spark, site_dir), cfg.site_id, cfg.as_of, "MANUAL", [(rule, n, 0)], run.run_id)
    return literal_rows(spark, [(rule, RULES[rule].table, n, sum(removed.values()))],
                        "rule string, table_name string, n_deleted bigint, n_cascaded bigint")


@writing
def manual_cleanup(spark: SparkSession, site_dir: str, rules: Sequence[str] = MANUAL_RULES,
                   cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the named rules one after another, each on what the ones before it left, write every
    changed table once and append one audit row per rule.

    Returns step, rule, table_name, n_deleted (without cascaded attributes) and n_remaining,
    the rows left in the rule's table after its step. An unknown or repeated name is rejected
    before anything is written.
    """
    unknown = [r for r in rules if r not in RULES]
    if unknown or len(set(rules)) < len(rules):
        raise SelectionError(f"no rules named {unknown!r}" if unknown else "a rule is named twice")
    site = site_for(spark, site_dir, term_attributes=True)
    absent = sorted({RULES[r].table for r in rules if not site.has(RULES[r].table)})
    if absent:
        raise SelectionError(f"the rules need the tables {absent!r}")
    run = run_for(spark, "manual_cleanup", site_dir, cfg, *rules)
    tagged = tag_rules(site, cfg, rules)
    counts = {}
    for table in tagged.tables.touched:
        run.write_tagged(table, tagged.tables.finished(table))
        counts[table] = {r[0]: r[1] for r in run.tagged(table).groupBy("removed_by").count().collect()}
    rows = []
    for step, rule, table in tagged.steps:
        later = [counts[table].get(r, 0) for r in rules[step:]]
        rows.append((step, rule, table, counts[table].get(rule, 0), counts[table].get("kept", 0) + sum(later)))
    append_audit(spark, audit_path(spark, site_dir), cfg.site_id, cfg.as_of, "MANUAL",
                 [(rule, n, 0) for _, rule, _, n, _ in rows], run.run_id)
    return literal_rows(spark, rows, "step int, rule string, table_name string, n_deleted bigint, n_remaining bigint")


@writing
def term_usage_recount(spark: SparkSession, site_dir: str) -> DataFrame:
    """Remove orphan term links, then set each term's stored count to the links that are left.

    Returns term_taxonomy_id, term_id, taxonomy, count_before and count_after for every term;
    both changed tables are written as new snapshots.
    """
    site = site_for(spark, site_dir)
    run = run_for(spark, "term_usage_recount", site_dir, DEFAULT_CONFIG)
    links = tag_rule(site, DEFAULT_CONFIG, "orphan_term_relationships").tables
    run.write_tagged("term_relationships", links.finished("term_relationships"))
    used = run.kept("term_relationships").groupBy("term_taxonomy_id").agg(F.count("*").alias("used"))
    terms = site["term_taxonomy"]
    counted = terms.join(used, "term_taxonomy_id", "left").withColumn("used", F.coalesce("used", F.lit(0)))
    run.write_once("term_taxonomy", counted.select(
        *[F.col("used").alias(c) if c == "count" else F.col(c) for c in terms.columns]))
    return counted.select("term_taxonomy_id", "term_id", "taxonomy", F.col("count").alias("count_before"),
                          F.col("used").alias("count_after"))


@writing
def apply_deletes(spark: SparkSession, site_dir: str) -> DataFrame:
    """The post-attribute snapshot without the orphan attributes, written to a new
    folder (the input is never overwritten)."""
    cfg = DEFAULT_CONFIG
    site = site_for(spark, site_dir)
    run = run_for(spark, "apply_deletes", site_dir, cfg)
    cands = integrity.orphans(site["postmeta"], site["posts"], "post_id", "ID")
    snapshot, _ = remove_rows(run, "postmeta", site["postmeta"], cands, ["meta_id"])
    return snapshot


def remove_rows(run, name: str, table: DataFrame, candidates: DataFrame,
                key: Sequence[str]) -> tuple[DataFrame, int]:
    """Write `table` without the rows whose key matches a candidate's key.

    Returns the new snapshot (read back from its folder) and the number of rows removed,
    read from the written layout's metadata.
    """
    run.write_tagged(name, tag_by_key(table, candidates, key, "deleted"))
    n = run.tagged(name).where(F.col("removed_by") == "deleted").count()
    return run.kept(name), n
