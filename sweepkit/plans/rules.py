"""Cleanup rules and the runner that applies them in order.

A rule claims rows of one table. The runner keeps each table as one DataFrame with a
`removed_by` column (NULL while the row is kept) and applies the rules in order; a
rule only looks at rows no earlier rule claimed, and reads other tables in their
current state (their kept rows). The result is one lazy plan per table, with no
chain of "input minus candidates" copies; written partitioned by `removed_by`, it
yields the new snapshot and the per-rule counts in a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.operators import integrity
from sweepkit.operators import dedup
from sweepkit.operators.sizing import hold
from sweepkit.operators.purge import (FINISHED_JOB_STATES, dirsize_pred, embed_cache_pred,
                                      trashed_pred)
from sweepkit.operators.transients import deadline_value, is_deadline, paired_value_name
from sweepkit.functions.stamps import days_before
from sweepkit.sources.schemas import TABLE_KEYS
from sweepkit.sources.snapshots import KEPT, REMOVED_BY

HIT = "__hit"


class Tables:
    """The tables of a run, each tagged with REMOVED_BY."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = {name: (df if REMOVED_BY in df.columns
                              else df.withColumn(REMOVED_BY, F.lit(None).cast("string")))
                       for name, df in frames.items()}
        self.touched: list[str] = []

    def has(self, name: str) -> bool:
        return name in self.frames

    def tagged(self, name: str) -> DataFrame:
        return self.frames[name]

    def kept(self, name: str) -> DataFrame:
        """Rows of `name` no rule has claimed so far."""
        return self.frames[name].where(F.col(REMOVED_BY).isNull())

    def set(self, name: str, df: DataFrame) -> None:
        self.frames[name] = df
        if name not in self.touched:
            self.touched.append(name)

    def finished(self, name: str) -> DataFrame:
        """The table with KEPT for unclaimed rows, ready to be written partitioned."""
        return self.frames[name].withColumn(REMOVED_BY, F.coalesce(F.col(REMOVED_BY), F.lit(KEPT)))


def _claim(df: DataFrame, rule: str, hit: Column) -> DataFrame:
    return df.withColumn(REMOVED_BY, F.when(F.col(REMOVED_BY).isNull() & F.coalesce(hit, F.lit(False)),
                                           F.lit(rule)).otherwise(F.col(REMOVED_BY)))


@dataclass
class Rule:
    """A rule claiming rows of `table`.

    `mark(df, tables, cfg)` returns `df` with a boolean column HIT marking the rows the
    rule would claim among the unclaimed ones, and optionally a `__group_id` column for
    rules that claim whole groups (the duplicate rules).
    """

    name: str
    table: str
    mark: Callable[[DataFrame, Tables, SweepConfig], DataFrame]
    key: tuple[str, ...] = ()
    grouped: bool = False
    # (parent table, child column, parent key) lookups the rule makes. A rule without
    # parents is row-local or group-local: removing rows never gives it new candidates.
    parents: tuple[tuple[str, str, str], ...] = ()
    # For grouped rules: the group columns and the row id whose minimum survives.
    group_by: tuple[str, ...] = ()
    id_col: str = ""

    def __post_init__(self):
        if not self.key:
            self.key = TABLE_KEYS[self.table]

    def candidates(self, tables: Tables, cfg: SweepConfig) -> DataFrame:
        """The unclaimed rows the rule would claim, with the table's columns."""
        df = self.mark(tables.tagged(self.table), tables, cfg)
        cols = [c for c in tables.tagged(self.table).columns if c != REMOVED_BY]
        return df.where(F.col(REMOVED_BY).isNull() & F.col(HIT)).select(cols)

    def apply(self, tables: Tables, cfg: SweepConfig) -> None:
        base_cols = tables.tagged(self.table).columns
        df = self.mark(tables.tagged(self.table), tables, cfg)
        tables.set(self.table, _claim(df, self.name, F.col(HIT)).select(base_cols))


def _lowest(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """The `limit` lowest rows by `keys`, held.

    Spark keeps a queue as long as the limit for a top-k; beyond 10,000 rows it sorts
    instead, so a batch of any size needs no more memory than a small one.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.execution.topKSortFallbackThreshold"
    before = conf.get(name)
    conf.set(name, "10000")
    try:
        batch = hold(rows.orderBy(*keys).limit(limit))
        batch.count()
        return batch
    finally:
        conf.set(name, before)


def apply_capped(rule: Rule, tables: Tables, cfg: SweepConfig, limit: int) -> int:
    """Claim only a batch: the `limit` lowest keys, or for grouped rules every
    non-survivor of the `limit` groups with the lowest surviving id.

    The rule's candidate keys are computed once; the count and the batch both come from
    them, and the batch is joined back, so no key passes through the driver. Returns the
    number of rows the uncapped rule would claim.
    """
    base = tables.tagged(rule.table)
    marked = rule.mark(base, tables, cfg)
    hit = F.col(REMOVED_BY).isNull() & F.coalesce(F.col(HIT), F.lit(False))
    keys = ["__group_id"] if rule.grouped else list(rule.key)
    hits = hold(marked.where(hit).select(*keys))
    n_all = hits.count()
    if n_all <= limit:
        tables.set(rule.table, _claim(marked, rule.name, hit).select(base.columns))
        return n_all
    batch = _lowest(hits.distinct(), keys, limit)
    chosen = integrity.with_member_flag(marked, batch, keys, keys, "__chosen")
    out = _claim(chosen, rule.name, hit & F.col("__chosen"))
    tables.set(rule.table, out.select(base.columns))
    return n_all


# ---- rule kinds -------------------------------------------------------------------

def predicate_rule(name: str, table: str, pred: Callable[[SweepConfig], Column]) -> Rule:
    def mark(df, tables, cfg):
        return df.withColumn(HIT, pred(cfg))
    return Rule(name, table, mark)


def orphan_rule(name: str, table: str, owner: str, parent: str, parent_key: str) -> Rule:
    """Rows whose `owner` matches no key of the parent table's kept rows; NULL qualifies."""
    def mark(df, tables, cfg):
        flagged = integrity.with_parent_flag(df, tables.kept(parent), owner, parent_key, "__exists")
        return flagged.withColumn(HIT, ~F.col("__exists")).drop("__exists")
    return Rule(name, table, mark, parents=((parent, owner, parent_key),))


def duplicate_rule(name: str, table: str, owner: str, id_col: str) -> Rule:
    """Members of groups equal in (owner, meta_key, meta_value), NULL equal to NULL,
    among unclaimed rows; the lowest id survives."""
    by = [owner, "meta_key", "meta_value"]

    def mark(df, tables, cfg):
        marked = dedup.mark_duplicates(df, by, id_col, eligible=F.col(REMOVED_BY).isNull())
        marked = marked.withColumnRenamed("kept_id", "__group_id")
        return marked.withColumn(HIT, F.col("__group_id").isNotNull() & (F.col(id_col) != F.col("__group_id")))
    return Rule(name, table, mark, grouped=True, group_by=tuple(by), id_col=id_col)


def term_link_rule(name: str = "orphan_term_relationships") -> Rule:
    """Links with a taxonomy row outside the excluded taxonomies and no post."""
    def mark(df, tables, cfg):
        tt = tables.kept("term_taxonomy").where(F.col("taxonomy").isNotNull())
        if cfg.excluded_taxonomies:
            tt = tt.where(~F.col("taxonomy").isin(list(cfg.excluded_taxonomies)))
        f1 = integrity.with_parent_flag(df, tt, "term_taxonomy_id", "term_taxonomy_id", "__tt")
        f2 = integrity.with_parent_flag(f1, tables.kept("posts"), "object_id", "ID", "__post")
        return f2.withColumn(HIT, F.col("__tt") & ~F.col("__post")).drop("__tt", "__post")
    return Rule(name, "term_relationships", mark,
                parents=(("term_taxonomy", "term_taxonomy_id", "term_taxonomy_id"),
                         ("posts", "object_id", "ID")))


def variation_rule(name: str = "orphaned_variations", post_type: str = "product_variation") -> Rule:
    """Variations whose parent matches no kept post; parent 0 is missing."""
    def mark(df, tables, cfg):
        if not cfg.shop:
            return df.withColumn(HIT, F.lit(False))
        flagged = integrity.with_parent_flag(df, tables.kept("posts"), "post_parent", "ID", "__exists")
        return flagged.withColumn(HIT, (F.col("post_type") == post_type) & ~F.col("__exists")) \
            .drop("__exists")
    return Rule(name, "posts", mark, parents=(("posts", "post_parent", "ID"),))


def unpaired_deadline_rule(name: str = "orphan_transient_timeouts") -> Rule:
    """Deadline rows whose value row is not among the kept options."""
    def mark(df, tables, cfg):
        names = tables.kept("site_options").select(F.col("option_name").alias("__n"))
        flagged = integrity.with_parent_flag(df.withColumn("__pair", paired_value_name()),
                                             names, "__pair", "__n", "__paired")
        return flagged.withColumn(HIT, is_deadline() & ~F.col("__paired")).drop("__paired", "__pair")
    return Rule(name, "site_options", mark, parents=(("site_options", "__pair", "option_name"),))


def _finished_old(cfg: SweepConfig) -> Column:
    return F.col("status").isin(list(FINISHED_JOB_STATES)) & \
        (F.col("scheduled_date_gmt") < days_before(cfg.as_of, cfg.job_retention_days))


def _expired(cfg: SweepConfig) -> Column:
    return is_deadline() & (deadline_value() < F.lit(float(cfg.as_of_epoch)))


# ---- the rule catalogue -------------------------------------------------------------

def rule_catalogue() -> dict[str, Rule]:
    rules = [
        orphan_rule("orphan_postmeta", "postmeta", "post_id", "posts", "ID"),
        duplicate_rule("duplicated_postmeta", "postmeta", "post_id", "meta_id"),
        predicate_rule("oembed_postmeta", "postmeta", lambda cfg: embed_cache_pred(cfg.oembed_pattern)),
        orphan_rule("orphan_commentmeta", "commentmeta", "comment_id", "comments", "comment_ID"),
        duplicate_rule("duplicated_commentmeta", "commentmeta", "comment_id", "meta_id"),
        orphan_rule("orphan_termmeta", "termmeta", "term_id", "terms", "term_id"),
        duplicate_rule("duplicated_termmeta", "termmeta", "term_id", "meta_id"),
        term_link_rule(),
        orphan_rule("orphan_usermeta", "usermeta", "user_id", "users", "ID"),
        duplicate_rule("duplicated_usermeta", "usermeta", "user_id", "umeta_id"),
        variation_rule(),
        predicate_rule("action_scheduler_old", "scheduler_actions", _finished_old),
        orphan_rule("orphan_action_logs", "scheduler_logs", "action_id", "scheduler_actions", "action_id"),
        predicate_rule("trashed_comments", "comments", lambda cfg: trashed_pred()),
        predicate_rule("expired_transients", "site_options", _expired),
        unpaired_deadline_rule(),
        predicate_rule("dirsize_cache", "site_options", lambda cfg: dirsize_pred()),
    ]
    return {r.name: r for r in rules}


RULES = rule_catalogue()


def weekly_rule_names(cfg: SweepConfig, has_terms: bool = False) -> list[str]:
    """The weekly pass in its fixed order. Term-attribute rules need the term tables;
    user rules are skipped on a multisite network, where users are shared."""
    names = ["orphan_postmeta", "duplicated_postmeta", "oembed_postmeta",
             "orphan_commentmeta", "duplicated_commentmeta"]
    if has_terms:
        names += ["orphan_termmeta", "duplicated_termmeta"]
    names += ["orphan_term_relationships"]
    if not cfg.multisite:
        names += ["orphan_usermeta", "duplicated_usermeta"]
    names += ["orphaned_variations"]
    return names


@dataclass
class Outcome:
    """Tables after a run of rules, and the rules in their step order."""

    tables: Tables
    steps: list[tuple[int, str, str]] = field(default_factory=list)  # (step, rule, table)


def run_rules(tables: Tables, names: Sequence[str], cfg: SweepConfig) -> Outcome:
    """Apply the named rules in order (lazily); each sees the rows left by the ones before."""
    out = Outcome(tables)
    for i, name in enumerate(names, start=1):
        rule = RULES[name]
        rule.apply(tables, cfg)
        out.steps.append((i, name, rule.table))
    return out
