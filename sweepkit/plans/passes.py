"""The scheduled cleanup passes: daily job history, weekly attributes, monthly comments
and caches, and all three in a row.

Each pass tags its tables lazily (see `rules.py`), writes every touched table once,
partitioned by the removing rule, reads the per-rule counts back from that layout,
and only then appends its audit rows. A pass's folders are keyed by a run id, so a
restarted run skips finished writes and appends nothing twice. Input tables are
never written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweepkit.config import SweepConfig
from sweepkit.operators import integrity
from sweepkit.functions.rows import literal_rows
from sweepkit.operators.audit import append_audit
from sweepkit.operators.sizing import hold
from sweepkit.plans.rules import HIT, RULES, Tables, apply_capped, run_rules, weekly_rule_names
from sweepkit.sources.schemas import TABLE_KEYS
from sweepkit.sources.site import Site
from sweepkit.sources.snapshots import KEPT, REMOVED_BY, RunFolder

DAILY_RULES = ["action_scheduler_old", "orphan_action_logs"]
PASS_AUDIT_RULE = {"daily": "action_scheduler_daily", "weekly": "database_weekly",
                   "monthly": "monthly"}


@dataclass
class Tagged:
    """A pass's tagged tables (lazy) and its steps (step, rule, table)."""

    tables: Tables
    steps: list[tuple[int, str, str]]
    cascade_table: str | None = None
    reparented: DataFrame | None = None


@dataclass
class PassResult:
    name: str
    steps: list[tuple[int, str, str]]
    deleted: dict[str, int]                      # rule -> rows removed from its own table
    remaining: dict[str, int]                    # table -> rows kept
    cascaded: int = 0
    site: Site | None = None
    audit_entries: list[tuple[str, int, int]] = field(default_factory=list)

    @property
    def total(self) -> int:
        if self.name == "daily":
            return self.deleted.get("action_scheduler_old", 0)
        return sum(self.deleted.get(r, 0) for _, r, _ in self.steps)


def _tables(site: Site, names) -> Tables:
    return Tables({n: site[n] for n in names if site.has(n)})


def tag_daily(site: Site, cfg: SweepConfig, tables: Tables | None = None) -> Tagged | None:
    """Finished jobs older than the retention, then log rows whose job is gone."""
    if not site.scheduler_enabled:
        return None
    tables = tables or _tables(site, ["scheduler_actions", "scheduler_logs"])
    run_rules(tables, [n for n in DAILY_RULES if tables.has(RULES[n].table)], cfg)
    return Tagged(tables, [(step, n, RULES[n].table) for step, n in enumerate(DAILY_RULES, start=1)])


WEEKLY_TABLES = ("posts", "postmeta", "comments", "commentmeta", "term_taxonomy",
                 "term_relationships", "users", "usermeta", "terms", "termmeta")


def tag_weekly(site: Site, cfg: SweepConfig, tables: Tables | None = None) -> Tagged:
    """The weekly rules in their fixed order on one snapshot."""
    has_terms = site.has("termmeta") and site.has("terms")
    names = weekly_rule_names(cfg, has_terms)
    tables = tables or _tables(site, WEEKLY_TABLES)
    return Tagged(tables, run_rules(tables, names, cfg).steps)


def tag_monthly(site: Site, cfg: SweepConfig, reparent: bool = True,
                tables: Tables | None = None) -> Tagged:
    """Empty the comment trash (attributes cascade, replies move up), then expired cache
    deadlines, then deadlines left without a value."""
    tables = tables or _tables(site, ["comments", "commentmeta", "site_options"])
    moved = empty_trash(tables, cfg, reparent)
    steps = [(1, "trashed_comments", "comments")]
    for i, name in enumerate(["expired_transients", "orphan_transient_timeouts"], start=2):
        RULES[name].apply(tables, cfg)
        steps.append((i, name, "site_options"))
    return Tagged(tables, steps, cascade_table="commentmeta", reparented=moved)


def tag_rule(site: Site, cfg: SweepConfig, name: str) -> Tagged:
    """One rule on its own, with all that goes with it: emptying the comment trash also
    removes the comments' attributes and moves their replies up."""
    rule = RULES[name]
    if name == "trashed_comments":
        tables = _tables(site, ["comments", "commentmeta"])
        return Tagged(tables, [(1, name, rule.table)], "commentmeta", empty_trash(tables, cfg))
    tables = _tables(site, {rule.table, *(parent for parent, _, _ in rule.parents)})
    rule.apply(tables, cfg)
    return Tagged(tables, [(1, name, rule.table)])


def tag_rules(site: Site, cfg: SweepConfig, names: Sequence[str]) -> Tagged:
    """Chosen rules in the given order on one set of tables, each with all that goes with it."""
    wanted = {t for n in names for t in (RULES[n].table, *(parent for parent, _, _ in RULES[n].parents))}
    if "trashed_comments" in names:
        wanted.add("commentmeta")
    tables = _tables(site, wanted)
    for name in names:
        if name == "trashed_comments":
            empty_trash(tables, cfg)
        else:
            RULES[name].apply(tables, cfg)
    return Tagged(tables, [(step, name, RULES[name].table) for step, name in enumerate(names, start=1)])


def empty_trash(tables: Tables, cfg: SweepConfig, reparent: bool = True) -> DataFrame | None:
    """Tag trashed comments and their attributes; returns the replies that move up."""
    RULES["trashed_comments"].apply(tables, cfg)
    comments = tables.tagged("comments")
    removed = comments.where(F.col(REMOVED_BY) == "trashed_comments")
    cm = integrity.with_member_flag(tables.tagged("commentmeta"), removed, ["comment_id"],
                                    ["comment_ID"], "__gone")
    cm = cm.withColumn(REMOVED_BY, F.when(F.col(REMOVED_BY).isNull() & F.col("__gone"),
                                          F.lit("trashed_comments")).otherwise(F.col(REMOVED_BY)))
    tables.set("commentmeta", cm.drop("__gone"))
    moved = None
    if reparent:
        moved = integrity.reparent(comments.drop(REMOVED_BY), removed.drop(REMOVED_BY),
                                   "comment_ID", "comment_parent")
        tables.set("comments", integrity.with_new_parents(comments, moved, "comment_ID", "comment_parent"))
    return moved


def tag_cleanup(site: Site, cfg: SweepConfig, reparent: bool = False) -> dict[str, Tagged]:
    """A full cleanup (daily, weekly, monthly in order) on one lazy set of tables, which all
    three passes share. Row counts don't need the replies' new parents (`reparent`)."""
    tables = _tables(site, [*WEEKLY_TABLES, "scheduler_actions", "scheduler_logs", "site_options"])
    return {"daily": tag_daily(site, cfg, tables=tables) or Tagged(tables, []),
            "weekly": tag_weekly(site, cfg, tables=tables),
            "monthly": tag_monthly(site, cfg, reparent=reparent, tables=tables)}


def candidates(tagged: Tagged) -> DataFrame:
    """Every claimed row: table_name, row_id, row_id2, rule, step (a dry run)."""
    step_of = {r: s for s, r, _ in tagged.steps}
    out = None
    for name in tagged.tables.touched:
        df = tagged.tables.tagged(name).where(F.col(REMOVED_BY).isNotNull())
        key = TABLE_KEYS[name]
        step = F.lit(None).cast("int")
        for r, s in step_of.items():
            step = F.when(F.col(REMOVED_BY) == r, F.lit(s)).otherwise(step)
        part = df.select(F.lit(name).alias("table_name"), F.col(key[0]).cast("bigint").alias("row_id"),
                         (F.col(key[1]) if len(key) > 1 else F.lit(None)).cast("bigint").alias("row_id2"),
                         F.col(REMOVED_BY).alias("rule"), step.alias("step"))
        out = part if out is None else out.unionByName(part)
    return out


def write_tables(tables: Tables, steps: dict[str, list[tuple[int, str, str]]], run: RunFolder) -> dict:
    """Write each touched table once, partitioned by the removing rule, then the run's record:
    the steps of each pass, and the rows of each table by rule."""
    counts = {}
    for table in tables.touched:
        run.write_tagged(table, tables.finished(table))
        counts[table] = {r[0]: r[1] for r in run.tagged(table).groupBy(REMOVED_BY).count().collect()}
    return run.finish({"steps": steps, "counts": counts})


def written_site(record: dict, run: RunFolder, site: Site) -> Site:
    """The site with the tables that a run left."""
    return site.replace(**{table: run.kept(table) for table in record["counts"]})


def pass_result(name: str, record: dict, site: Site) -> PassResult:
    """What one pass did, from the record of its run."""
    counts = record["counts"]
    steps = [tuple(step) for step in record["steps"][name]]
    deleted = {rule: counts.get(table, {}).get(rule, 0) for _, rule, table in steps}
    remaining = {table: counts.get(table, {}).get(KEPT, 0) for _, _, table in steps}
    cascaded = counts.get("commentmeta", {}).get("trashed_comments", 0) if name == "monthly" else 0
    res = PassResult(name, steps, deleted, remaining, cascaded, site)
    res.audit_entries = [(rule, n, 0) for rule, n in deleted.items()] + [(PASS_AUDIT_RULE[name], res.total, 0)]
    return res


def write_pass(name: str, tagged: Tagged, run: RunFolder, site: Site) -> PassResult:
    """Write the tables of one pass and return what it did."""
    record = write_tables(tagged.tables, {name: tagged.steps}, run)
    return pass_result(name, record, written_site(record, run, site))


STEP_SCHEMA = T.StructType([T.StructField("step", T.IntegerType()),
                            T.StructField("rule", T.StringType()),
                            T.StructField("table_name", T.StringType()),
                            T.StructField("n_deleted", T.LongType())])


def step_rows(spark, res: PassResult, extra: str | None = None) -> DataFrame:
    """One row per step: step, rule, table_name, n_deleted[, extra]."""
    schema = STEP_SCHEMA
    rows = []
    for step, rule, table in res.steps:
        row = [step, rule, table, res.deleted.get(rule, 0)]
        if extra == "n_remaining":
            row.append(res.remaining.get(table, 0))
        elif extra == "n_cascaded":
            row.append(res.cascaded if rule == "trashed_comments" else 0)
        rows.append(tuple(row))
    if extra:
        schema = T.StructType(STEP_SCHEMA.fields + [T.StructField(extra, T.LongType())])
    return literal_rows(spark, rows, schema)


def run_pass(name: str, site: Site, cfg: SweepConfig, run: RunFolder,
             audit_path: str | None = None) -> PassResult | None:
    """Tag, write and (optionally) audit one pass. None when the pass cannot run
    (the daily pass without scheduler tables)."""
    record = run.finished()
    if record is not None:              # read it back, recompute nothing
        res = pass_result(name, record, written_site(record, run, site))
    else:
        if name == "daily":
            tagged = tag_daily(site, cfg)
        elif name == "weekly":
            tagged = tag_weekly(site, cfg)
        else:
            tagged = tag_monthly(site, cfg)
        if tagged is None:
            return None
        res = write_pass(name, tagged, run, site)
    if audit_path:
        append_audit(site.spark, audit_path, cfg.site_id, cfg.as_of, "AUTO",
                     res.audit_entries, run.run_id)
    return res


def run_all(site: Site, cfg: SweepConfig, run: RunFolder, audit_path: str | None) -> list[PassResult]:
    """Daily, weekly and monthly passes in order, each on what the previous one left. They tag
    the same tables, so each changed table is written once, after all three; the audit rows of
    all passes follow."""
    record = run.finished()
    if record is None:
        passes = tag_cleanup(site, cfg, reparent=True)
        record = write_tables(passes["monthly"].tables, {name: tagged.steps for name, tagged in passes.items()}, run)
    left = written_site(record, run, site)
    results = [pass_result(name, record, left) for name in ("daily", "weekly", "monthly")]
    if audit_path:
        entries = [e for r in results if r.steps for e in r.audit_entries]
        append_audit(site.spark, audit_path, cfg.site_id, cfg.as_of, "AUTO", entries, run.run_id)
    return results


def tag_capped(site: Site, cfg: SweepConfig, name: str, limit: int) -> tuple[Tagged | None, dict[str, int]]:
    """A capped daily or weekly pass: each rule claims one batch of its candidates.

    Also returns, per rule, how many rows the uncapped rule would claim on the tables
    as it sees them; minus the rows the batch removed, that is what is left for later
    runs.
    """
    if name == "daily":
        if not site.scheduler_enabled:
            return None, {}
        tables = _tables(site, ["scheduler_actions", "scheduler_logs"])
        names = DAILY_RULES
    else:
        tables = _tables(site, WEEKLY_TABLES)
        names = weekly_rule_names(cfg, site.has("termmeta") and site.has("terms"))
    steps = []
    candidates_all: dict[str, int] = {}
    for i, rule_name in enumerate(names, start=1):
        rule = RULES[rule_name]
        if not tables.has(rule.table):
            continue
        candidates_all[rule_name] = apply_capped(rule, tables, cfg, limit)
        steps.append((i, rule_name, rule.table))
    return Tagged(tables, steps), candidates_all


ROW = "__row"       # hash of a row's columns: tells rows with equal keys apart


def _with_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn(ROW, F.xxhash64(*[F.col(f"`{c}`") for c in columns]))


def _without(df: DataFrame, removed: DataFrame | None, table: str) -> DataFrame:
    """`df` without the rows that `removed` names by key and hash."""
    if removed is None:
        return df
    by = [*TABLE_KEYS[table], ROW]
    columns = [c for c in df.columns if c != REMOVED_BY]
    return _with_row(df, columns).join(removed.select(by).hint("shuffle_hash"), by, "left_anti").select(df.columns)


def run_fixpoint(site: Site, cfg: SweepConfig, run: RunFolder,
                 audit_path: str | None) -> tuple[list[tuple[int, int, str, str, int]], Site]:
    """Repeat the weekly pass until a round removes nothing (that round included).

    Round 1 is a full weekly pass. Later rounds are evaluated semi-naively: tables only
    shrink, so a rule can find new rows only through a parent lookup whose parent lost rows
    in the previous round (removing rows never creates a duplicate group, a pattern match or
    a missing comment or user). Such a rule is re-run only on the rows that point at a
    removed parent key; every other rule removes 0. A round writes just the keys of the rows
    it removes; each changed table is written once, after the last round.
    """
    record = run.finished() or run.finish(_rounds(site, cfg, run))
    rows = [tuple(row) for row in record["rows"]]
    if audit_path:
        entries = [(rule, n, 0) for (_, _, rule, _, n) in rows]
        append_audit(site.spark, audit_path, cfg.site_id, cfg.as_of, "AUTO", entries, run.run_id)
    return rows, site.replace(**{t: run.read(t) for t in record["tables"]})


def _rounds(site: Site, cfg: SweepConfig, run: RunFolder) -> dict:
    def written(name: str, table: str, df: DataFrame) -> DataFrame:
        df = _with_row(df, site[table].columns).select(*TABLE_KEYS[table], ROW, REMOVED_BY)
        run.write_once(name, df)
        return run.read(name)

    tagged = tag_weekly(site, cfg)
    counts: dict[str, int] = {}
    delta: dict[str, DataFrame] = {}            # rows removed in the previous round, per table
    for t in tagged.tables.touched:
        gone = written(f"round1/{t}", t, tagged.tables.tagged(t).where(F.col(REMOVED_BY).isNotNull()))
        found = {r[0]: r[1] for r in gone.groupBy(REMOVED_BY).count().collect()}
        if found:
            delta[t] = gone
            counts |= found
    rows = [(1, s, r, t, counts.get(r, 0)) for s, r, t in tagged.steps]
    removed, number = dict(delta), 1
    parents = {p for _, name, _ in tagged.steps for p, _, _ in RULES[name].parents}
    while delta:
        number += 1
        tables = Tables({p: _without(site[p], removed.get(p), p) for p in parents})
        now: dict[str, DataFrame] = {}
        for step, name, t in tagged.steps:
            rule, n = RULES[name], 0
            lookups = [(p, c, k) for p, c, k in rule.parents if p in delta]
            if lookups:
                df = Tables({t: site[t]}).tagged(t)
                for p, c, k in lookups:
                    df = integrity.with_member_flag(df, delta[p], [c], [k], f"__in_{c}")
                flags = [f"__in_{c}" for _, c, _ in lookups]
                near = df.where(F.greatest(*flags) if len(flags) > 1 else F.col(flags[0])).drop(*flags)
                # Only these few rows meet the keys removed so far, not the whole table.
                near = hold(_without(_without(near, removed.get(t), t), now.get(t), t))
                hits = written(f"round{number}/{name}", t, rule.mark(near, tables, cfg).where(F.col(HIT))
                               .withColumn(REMOVED_BY, F.lit(name)))
                n = hits.count()
                if n:
                    now[t] = now[t].unionByName(hits) if t in now else hits
                    if tables.has(t):
                        tables.set(t, _without(tables.tagged(t), hits, t))
            rows.append((number, step, name, t, n))
        for t, hits in now.items():
            removed[t] = removed[t].unionByName(hits) if t in removed else hits
        delta = now
    for t, gone in removed.items():
        run.write_once(t, _without(site[t], gone, t))
    return {"rows": rows, "tables": list(removed)}
