"""Plan shape: filters reach the scan, no Python in rule plans, no cartesian products,
no window that gathers a whole table, broadcasts only of bounded inputs."""

import re

from sweepkit.jobs import findings, reports
from sweepkit.operators import dedup, integrity, sizing
from sweepkit.sources.site import load_site
from sweepkit.streaming import orphan_stream
from sweepkit.streaming.log_totals import run_log_totals


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf_dirs):
    p = plan(findings.action_scheduler_old(spark, sf_dirs["sf0.001"]))
    assert "PushedFilters" in p and "In(status" in p
    p = plan(findings.trashed_comments(spark, sf_dirs["sf0.001"]))
    assert "EqualTo(comment_approved,trash)" in p


def test_dedup_uses_no_window_and_no_table_shuffle(spark, sf_dirs):
    site = load_site(spark, sf_dirs["sf0.001"])
    p = plan(dedup.duplicates(site["postmeta"], ["post_id", "meta_key", "meta_value"], "meta_id"))
    assert "Window" not in p
    # Candidate pairs and exact groups are measured small here, so both are broadcast
    # and the attribute table is read once without an exchange.
    assert p.count("BroadcastHashJoin") >= 2
    assert "Exchange hashpartitioning" not in p


def test_many_repeated_groups_are_found_without_a_broadcast(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 7, "a", "x"), (2, 7, "a", "x"), (3, 8, "a", "x"), (4, None, "b", None), (5, None, "b", None),
                                  (6, 7, "a", None), (7, 7, None, "a")], "meta_id long, post_id long, meta_key string, meta_value string")
    monkeypatch.setattr(dedup, "measure", lambda df, row_bytes=None: (df, False))
    marked = dedup.mark_duplicates(rows, ["post_id", "meta_key", "meta_value"], "meta_id")
    assert "Broadcast" not in plan(marked)
    assert {r.meta_id: r.kept_id for r in marked.collect()} == {1: 1, 2: 1, 3: None, 4: 4, 5: 4, 6: None, 7: None}


def test_orphans_probe_a_broadcast_of_missing_owners(spark, sf_dirs):
    site = load_site(spark, sf_dirs["sf0.001"])
    p = plan(integrity.orphans(site["postmeta"], site["posts"], "post_id", "ID"))
    assert "BroadcastHashJoin" in p and "Exchange hashpartitioning" not in p


def test_scan_reads_only_needed_columns(spark, sf_dirs):
    p = plan(reports.revisions(spark, sf_dirs["sf0.001"]))
    assert "ReadSchema: struct<post_type:string>" in p


def test_only_what_is_measured_small_is_broadcast(spark, sf_dirs):
    site = load_site(spark, sf_dirs["sf0.001"])
    missing = plan(integrity.missing_parent_keys(site["postmeta"], site["posts"], "post_id", "ID"))
    large = sizing.measured_side(site["posts"].select("ID"), max_rows=1)
    joined = plan(site["postmeta"].join(large, site["postmeta"]["post_id"] == large["ID"], "left"))
    for p in (missing, joined):
        assert "ShuffledHashJoin" in p and "Broadcast" not in p


def test_keys_of_several_columns_count_in_full(spark):
    # Found by two keys, a row takes four times the memory of a row found by one id.
    rows = spark.range(200_000).selectExpr("id AS a", "id + 1 AS b")
    both = plan(integrity.with_member_flag(rows, rows, ["a", "b"], ["a", "b"], "known"))
    assert "ShuffledHashJoin" in both and "Broadcast" not in both
    assert "BroadcastHashJoin" in plan(integrity.with_member_flag(rows, rows, ["a"], ["a"], "known"))


def test_broadcasts_of_a_job_fit_a_small_driver(spark):
    @sizing.reporting
    def job():
        ids = spark.range(300_000)
        return spark.createDataFrame([(sizing.measure(ids)[1],) for _ in range(3)], "small boolean")
    # A row of ids takes about 64 bytes in memory, so only one side of 19 MB fits 32 MiB.
    assert [r.small for r in job().collect()] == [True, False, False]


def test_orphan_stream_sorts_no_rows(spark, monkeypatch):
    monkeypatch.setattr(orphan_stream, "measure", lambda df: (df, False))
    rows = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None)], "meta_id long, post_id long")
    flagged = orphan_stream.flag_orphans(rows, spark.createDataFrame([(7,), (7,)], "ID long"), "post_id", "ID")
    p = plan(flagged)
    assert "ShuffledHashJoin" in p and "Sort" not in p
    assert sorted(r.meta_id for r in flagged.collect()) == [3, 4]


def test_log_totals_spread_their_state(spark, sf_dirs, tmp_path):
    q = run_log_totals(spark, f"{sf_dirs['sf0.001']}/cleanup_log.parquet", str(tmp_path / "totals"), str(tmp_path / "progress"))
    q.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(q.runId)) for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_broadcast_rows_are_found_by_one_number(spark):
    """Found by several keys or by a text, a few rows take a whole memory page."""
    rows = spark.createDataFrame([(1, 7, "a", "x"), (2, 7, "a", "x"), (3, 8, None, None), (4, 8, None, None), (5, 9, "b", None)],
                                 "meta_id long, post_id long, meta_key string, meta_value string")
    first = rows.where("meta_id = 1")
    marked = dedup.mark_duplicates(rows, ["post_id", "meta_key", "meta_value"], "meta_id")
    member = integrity.with_member_flag(rows, first, ["post_id", "meta_key"], ["post_id", "meta_key"], "found")
    parent = integrity.with_parent_flag(rows, first, "meta_key", "meta_key", "found")
    for df in (marked, member, parent):
        keys = re.findall(r"HashedRelationBroadcastMode\(List\((.*?)\),\s*false\)", plan(df))
        assert keys and all(re.fullmatch(r"input\[\d+, bigint, \w+\]", key) for key in keys)
    assert {r.meta_id: r.kept_id for r in marked.collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: None}
    assert {r.meta_id for r in member.where("found").collect()} == {r.meta_id for r in parent.where("found").collect()} == {1, 2}


def test_sets_of_ids_take_few_bytes(spark):
    # As one row for each id, 1.5 million of them would be too many to broadcast.
    ids = spark.range(1_500_000)
    found = integrity.with_member_flag(spark.range(1_400_000, 1_600_000), ids, ["id"], ["id"], "known")
    assert "BroadcastHashJoin" in plan(found) and "ShuffledHashJoin" not in plan(found)
    assert found.where("known").count() == 100_000


def test_sets_of_ids_hold_any_number(spark):
    ends = [0, 1, -1, 63, 64, -64, -65, 4031, 4032, 4095, 4096, -4096, -4097, 2**63 - 1, -2**63]
    near = sorted({min(max(n + step, -2**63), 2**63 - 1) for n in ends for step in (-2, -1, 0, 1, 2)})
    ids = spark.createDataFrame([(n,) for n in [*ends, *ends, None]], "id long")
    rows = spark.createDataFrame([(n,) for n in [*near, None]], "own long")
    found = integrity.with_member_flag(rows, ids, ["own"], ["id"], "known").collect()
    assert len(found) == len(near) + 1 and {r.own for r in found if r.known} == set(ends)


def test_replies_climb_without_a_broadcast(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(integrity, "hold", lambda df: rounds.append(plan(df)) or df)
    removed = spark.range(1, 9).selectExpr("id", "id - 1 AS parent")
    assert {r.anc for r in integrity.resolve_ancestors(removed, "id", "parent").collect()} == {0}
    assert rounds and not any("Broadcast" in p for p in rounds)


def test_rows_of_many_repeated_groups_are_found_where_they_lie(spark):
    # The 64-bit hashes of 600,000 groups, one row for each, would be too many to broadcast.
    rows = spark.range(1_210_000).selectExpr("id AS meta_id", "id % 610000 AS post_id", "'a' AS meta_key", "string(id % 610000) AS meta_value")
    marked = dedup.mark_duplicates(rows, ["post_id", "meta_key", "meta_value"], "meta_id")
    assert "BroadcastHashJoin" in plan(marked)
    assert marked.where("kept_id = post_id").count() == 1_200_000
    assert marked.where("kept_id IS NULL").count() == 10_000
