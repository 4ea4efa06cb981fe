"""Jobs without reference SQL, checked against brute force, round trips and their own laws.
Hand-written rows here are made up for the tests."""

import unicodedata
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.jobs import findings, manual
from sweepkit.jobs.common import audit_path, run_for, site_for
from sweepkit.operators.audit import read_audit
from sweepkit.operators.purge import SelectionError
from sweepkit.plans import passes as P
from sweepkit.plans.passes import tag_rule
from sweepkit.plans.rules import RULES, Tables
from sweepkit.sources.site import load_site
from sweepkit.sources.snapshots import REMOVED_BY, RunFolder

CFG = SweepConfig()


def test_term_attribute_rules(spark, site_dir):
    d = site_dir({"terms": [(1, "one", "one"), (2, "two", "two")],
                  "termmeta": [(1, 1, "k", "v"), (2, 1, "k", "v"), (3, 3, "k", "v"), (4, None, "k", "v"),
                               (5, 3, "k", "v"), (6, 2, "k", None), (7, 2, "k", None)]},
                 optional=())
    assert sorted(r[0] for r in findings.orphan_termmeta(spark, d).select("meta_id").collect()) == [3, 4, 5]
    assert sorted(r[0] for r in findings.duplicated_termmeta(spark, d).select("meta_id").collect()) == [2, 5, 7]


def fold(s):
    if s is None:
        return None
    s = unicodedata.normalize("NFD", s.rstrip(" "))
    return "".join(c for c in s if unicodedata.category(c) != "Mn").casefold()


def test_folded_duplicates_match_brute_force(spark, sf_dirs):
    d = sf_dirs["odd"]
    rows = spark.read.parquet(f"{d}/postmeta.parquet").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.post_id, fold(r.meta_key), fold(r.meta_value))].append(r.meta_id)
    want = sorted((i, min(ids)) for ids in groups.values() if len(ids) > 1 for i in ids if i != min(ids))
    got = sorted((r[0], r[1]) for r in findings.duplicated_postmeta_ci(spark, d)
                 .select("meta_id", "kept_meta_id").collect())
    assert got == want


def test_capped_pass_without_a_cap_equals_the_pass(spark, sf_dirs):
    site = load_site(spark, sf_dirs["sf0.001"])
    tagged, found = P.tag_capped(site, CFG, "weekly", 10 ** 9)
    capped = P.write_pass("weekly", tagged, RunFolder(spark, f"test-cap-{uuid.uuid4().hex[:8]}"), site)
    full = P.write_pass("weekly", P.tag_weekly(site, CFG),
                        RunFolder(spark, f"test-full-{uuid.uuid4().hex[:8]}"), site)
    assert capped.deleted == full.deleted
    assert found == capped.deleted


def test_small_cap_takes_lowest_keys(spark, sf_dirs):
    site = load_site(spark, sf_dirs["sf0.01"])
    tagged, found = P.tag_capped(site, CFG, "weekly", 50)
    for _, rule, table in tagged.steps:
        claimed = tagged.tables.tagged(table).where(F.col(REMOVED_BY) == rule)
        n = claimed.count()
        if rule.startswith("duplicated_"):
            assert n <= found[rule]
        else:
            assert n == min(50, found[rule])


def test_each_rule_runs_alone(spark, sf_dirs):
    d = sf_dirs["sf0.001"]
    site = site_for(spark, d, term_attributes=True)
    for name, rule in RULES.items():
        row = manual.run_rule(spark, d, name).first()
        tables = Tables({t: site[t] for t in {rule.table, *(p for p, _, _ in rule.parents)}})
        assert row["n_deleted"] == rule.candidates(tables, CFG).count()
        run = run_for(spark, "run_rule", d, CFG, name)
        assert run.read(rule.table).where(F.col(REMOVED_BY) == "kept").count() == site[rule.table].count() - row["n_deleted"]
    audit = read_audit(spark, audit_path(spark, d)).where("mode = 'MANUAL'")
    assert {r["rule"] for r in audit.select("rule").collect()} >= set(RULES)


def test_chosen_rules_run_one_after_another(spark, sf_dirs):
    d = sf_dirs["sf0.001"]
    names = ["trashed_comments", "orphan_commentmeta", "orphaned_variations", "orphan_postmeta", "dirsize_cache"]
    site = site_for(spark, d, term_attributes=True)
    for row, name in zip(manual.manual_cleanup(spark, d, names).collect(), names, strict=True):
        tables = tag_rule(site, CFG, name).tables
        table = RULES[name].table
        assert (row["rule"], row["table_name"]) == (name, table)
        assert row["n_deleted"] == tables.tagged(table).where(F.col(REMOVED_BY) == name).count()
        site = site.replace(**{t: tables.kept(t) for t in tables.touched})
        assert row["n_remaining"] == site[table].count()
    with pytest.raises(SelectionError):
        manual.manual_cleanup(spark, d, ["dirsize_cache", "no_such_rule"])
