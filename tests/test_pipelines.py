"""Pipeline laws on the small data set: partitions, fixed points, convergence, restarts."""

import uuid

import pytest
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.jobs import manual, reports, streams
from sweepkit.operators.purge import SelectionError
from sweepkit.plans import passes as P
from sweepkit.plans.health import health_report
from sweepkit.sources.site import load_site
from sweepkit.sources.snapshots import KEPT, REMOVED_BY, RunFolder
from sweepkit.streaming.log_totals import daily_totals

CFG = SweepConfig()


def fresh_run(spark, name):
    return RunFolder(spark, f"test-{name}-{uuid.uuid4().hex[:8]}")


def test_candidates_and_kept_partition_each_table(spark, sf_dirs):
    site = load_site(spark, sf_dirs["sf0.001"])
    tagged = P.tag_weekly(site, CFG)
    cands = P.candidates(tagged)
    assert cands.count() == cands.dropDuplicates(["table_name", "row_id", "row_id2"]).count()
    for t in tagged.tables.touched:
        counts = dict(tagged.tables.finished(t).groupBy(REMOVED_BY).count().collect())
        assert sum(counts.values()) == site[t].count()
        assert counts.get(KEPT, 0) + cands.where(F.col("table_name") == t).count() == site[t].count()


def test_fixpoint_leaves_nothing(spark, sf_dirs):
    site = load_site(spark, sf_dirs["sf0.001"])
    rows, final = P.run_fixpoint(site, CFG, fresh_run(spark, "fix"), None)
    last = max(r[0] for r in rows)
    assert all(r[4] == 0 for r in rows if r[0] == last)
    assert P.candidates(P.tag_weekly(final, CFG)).count() == 0


def naive_rounds(site):
    """Full weekly passes until one removes nothing: the brute-force fixed point."""
    rows, current, rnd = [], site, 0
    while True:
        rnd += 1
        tagged = P.tag_weekly(current, CFG)
        frozen = {t: tagged.tables.finished(t).checkpoint(eager=True) for t in tagged.tables.touched}
        counts = {}
        for df in frozen.values():
            counts.update(dict(df.groupBy(REMOVED_BY).count().collect()))
        rows += [(rnd, s, r, t, counts.get(r, 0)) for s, r, t in tagged.steps]
        current = current.replace(**{t: df.where(F.col(REMOVED_BY) == KEPT).drop(REMOVED_BY)
                                     for t, df in frozen.items()})
        if all(counts.get(r, 0) == 0 for _, r, _ in tagged.steps):
            return rows, current


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_fixpoint_matches_naive_rounds(spark, sf_dirs, dataset):
    site = load_site(spark, sf_dirs[dataset])
    rows, final = P.run_fixpoint(site, CFG, fresh_run(spark, "fixn"), None)
    want, want_final = naive_rounds(site)
    assert rows == want
    for t in ("posts", "postmeta", "term_relationships"):
        assert final[t].count() == want_final[t].count()


def test_capped_daily_converges_to_uncapped(spark, sf_dirs):
    site = load_site(spark, sf_dirs["sf0.001"])
    full = P.write_pass("daily", P.tag_daily(site, CFG), fresh_run(spark, "full"), site)
    current = site
    for _ in range(20):
        tagged, _ = P.tag_capped(current, CFG, "daily", 100)
        res = P.write_pass("daily", tagged, fresh_run(spark, "cap"), current)
        assert all(n <= 100 for n in res.deleted.values())
        current = res.site
        if sum(res.deleted.values()) == 0:
            break
    for t in ("scheduler_actions", "scheduler_logs"):
        key = "action_id" if t == "scheduler_actions" else "log_id"
        a = {r[0] for r in current[t].select(key).collect()}
        b = {r[0] for r in full.site[t].select(key).collect()}
        assert a == b


def test_streams_count_each_row_once(spark, sf_dirs):
    d = sf_dirs["sf0.001"]
    log = spark.read.parquet(f"{d}/cleanup_log.parquet")
    want = sorted(tuple(r) for r in daily_totals(log).collect())
    assert sorted(tuple(r) for r in streams.cleanup_log_stream_totals(spark, d).collect()) == want
    assert sorted(tuple(r) for r in streams.cleanup_log_stream_totals(spark, d).collect()) == want
    n1 = streams.postmeta_orphan_stream(spark, d).count()
    n2 = streams.postmeta_orphan_stream(spark, d).count()
    assert n1 == n2 > 0


def test_manual_requests_are_validated(spark, sf_dirs):
    d = sf_dirs["sf0.001"]
    with pytest.raises(SelectionError):
        manual.delete_options(spark, d, names=[])
    with pytest.raises(SelectionError):
        manual.delete_options(spark, d, names=[f"o{i}" for i in range(51)])
    with pytest.raises(SelectionError):
        manual.disable_autoload(spark, d, names=[f"o{i}" for i in range(16)])
    with pytest.raises(SelectionError):
        manual.delete_keys(spark, d, "all", [])
    with pytest.raises(ValueError):
        manual.delete_keys(spark, d, "comments", ["color"])


def test_quantiles_within_rank_error(spark, sf_dirs):
    d = sf_dirs["sf0.01"]
    q = {r["table_name"]: r for r in reports.meta_value_size_quantiles(spark, d).collect()}
    sizes = sorted(r[0] for r in spark.read.parquet(f"{d}/postmeta.parquet")
                   .select(F.octet_length("meta_value")).where("meta_value is not null").collect())
    n = len(sizes)
    assert q["postmeta"]["n_values"] == n and q["postmeta"]["max_bytes"] == sizes[-1]
    for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v = q["postmeta"][col]
        lo, hi = sizes.index(v), n - 1 - sizes[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n
