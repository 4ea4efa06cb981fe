"""Write-back batches and the consistent copy, by their laws and against plain loops."""

from collections import defaultdict

import pytest

from sweepkit.config import SweepConfig
from sweepkit.jobs import transfer
from sweepkit.jobs.common import run_for
from sweepkit.plans.transfer import in_batches
from sweepkit.sources.schemas import SCANNED_TABLES, TABLE_KEYS

CFG = SweepConfig()


def test_replaying_all_batches_gives_the_cleaned_tables(spark, sf_dirs):
    folder = sf_dirs["sf0.001"]
    changes = defaultdict(dict)
    for r in transfer.write_back_batches(spark, folder).collect():
        assert len(r.ids) <= 500 and (r.ids2 is None or len(r.ids2) == len(r.ids))
        for key in zip(r.ids, r.ids2 or [None] * len(r.ids)):
            key, value = (key, None) if r.action == "delete" and r.ids2 else (key[:1], key[1])
            assert key not in changes[r.table_name, r.action]
            changes[r.table_name, r.action][key] = value
    run = run_for(spark, "write_back_batches", folder, CFG)
    for table in run.finished()["counts"]:
        keys = TABLE_KEYS[table]
        columns = [*keys, "comment_parent"] if table == "comments" else list(keys)
        replayed = []
        for row in spark.read.parquet(f"{folder}/{table}.parquet").select(columns).collect():
            key = tuple(row[:len(keys)])
            if key not in changes[table, "delete"]:
                replayed.append((*key, changes[table, "reparent"].get(key, row[-1])) if table == "comments" else key)
        assert sorted(replayed) == sorted(map(tuple, run.kept(table).select(columns).collect()))


def test_batches_are_full_and_in_order(spark):
    rows = [("a", "delete", k * 7 % 1201, None) for k in range(1201)] + [("b", "delete", k % 3, k) for k in range(30)]
    got = in_batches(spark.createDataFrame(rows, "table_name string, action string, id long, id2 long"), 25).collect()
    a = sorted((r.batch, r.ids) for r in got if r.table_name == "a")
    assert [n for n, _ in a] == list(range(1, 50)) and [k for _, ids in a for k in ids] == list(range(1201))
    assert all(r.ids2 is None for r in got if r.table_name == "a")
    b = sorted((r.batch, list(zip(r.ids, r.ids2))) for r in got if r.table_name == "b")
    assert [p for _, pairs in b for p in pairs] == sorted((k % 3, k) for k in range(30))


def plain_copy(tables):
    """Remove rows whose required references lead nowhere until none is left, one table at a time."""
    def ids(table, column):
        return {r[column] for r in tables[table]} - {0, None}

    required = [("postmeta", "post_id", "posts", "ID"), ("comments", "comment_post_ID", "posts", "ID"),
                ("commentmeta", "comment_id", "comments", "comment_ID"), ("termmeta", "term_id", "terms", "term_id"),
                ("term_taxonomy", "term_id", "terms", "term_id"), ("usermeta", "user_id", "users", "ID"),
                ("scheduler_logs", "action_id", "scheduler_actions", "action_id")]
    before, size = {t: len(rows) for t, rows in tables.items()}, None
    while size != (size := sum(map(len, tables.values()))):
        there = ids("posts", "ID")
        tables["posts"] = [r for r in tables["posts"] if r["post_type"] not in ("revision", "product_variation") or r["post_parent"] in there]
        for table, column, parent, key in required:
            there = ids(parent, key)
            tables[table] = [r for r in tables[table] if r[column] in there]
        kinds, there = {r["term_taxonomy_id"]: r["taxonomy"] for r in tables["term_taxonomy"]}, ids("posts", "ID")
        tables["term_relationships"] = [r for r in tables["term_relationships"] if r["term_taxonomy_id"] in kinds and (
            r["object_id"] in there or kinds[r["term_taxonomy_id"]] in CFG.excluded_taxonomies)]
    reset = defaultdict(int)
    for table, refs in {"posts": [("post_parent", "posts", "ID"), ("post_author", "users", "ID")],
                        "comments": [("comment_parent", "comments", "comment_ID")], "term_taxonomy": [("parent", "terms", "term_id")]}.items():
        known = {parent: ids(parent, key) for _, parent, key in refs}
        reset[table] = sum(any(r[c] != 0 and r[c] not in known[parent] for c, parent, _ in refs) for r in tables[table])
    return {t: (before[t] - len(rows), reset[t], len(rows)) for t, rows in tables.items()}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_copy_keeps_the_largest_consistent_part(spark, sf_dirs, dataset):
    folder = sf_dirs[dataset]
    tables = {t: [r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()] for t in SCANNED_TABLES}
    got = {r.table_name: (r.n_removed, r.n_reset, r.n_kept) for r in transfer.consistent_site_copy(spark, folder).collect()}
    assert got == plain_copy(tables)
