"""Emptying the post trash and limiting revisions, against plain loops over the same rows."""

import datetime as dt

import pytest

from sweepkit.config import SweepConfig
from sweepkit.jobs import content
from sweepkit.jobs.common import run_for

DAY = dt.datetime(2025, 1, 1)
DEPENDENT = ("revision", "product_variation")


def post(number, kind="post", status="publish", parent=0, date=DAY):
    return (number, 1, date, kind, status, parent, "made up", "made-up")


def comment(number, on, parent=0):
    return (number, on, "made up", DAY, "text", "1", "", parent)


def climbed(start, parents, gone):
    seen = set()
    while start in gone:
        if start in seen:
            return 0
        seen.add(start)
        start = parents[start]
    return start


def test_trash_goes_with_all_that_belongs_to_it(spark, site_dir):
    posts = [post(1, status="trash"), post(2, "revision", parent=1), post(3, "revision", parent=2), post(4, parent=1),
             post(5, "page", parent=3), post(6, "Revision", parent=1), post(7, status="trash", parent=8), post(8, status="trash", parent=7),
             post(9, parent=7), post(10, "product_variation", parent=99), post(11, status="trash", parent=98), post(12, parent=11)]
    comments = [comment(1, 1), comment(2, 4, parent=1), comment(3, 4, parent=2), comment(4, 3, parent=2), comment(5, 9, parent=4)]
    folder = site_dir({
        "posts": posts, "comments": comments, "postmeta": [(k, k, "a", "b") for k in range(1, 15)],
        "commentmeta": [(k, k, "a", None) for k in range(1, 7)],
        "term_taxonomy": [(1, 1, "category", "", 0, 0), (2, 2, "link_category", "", 0, 0)],
        "term_relationships": [(1, 1, 0), (1, 2, 0), (1, 3, 0), (4, 1, 0), (3, 1, 0)]})
    gone = {p[0] for p in posts if p[4] == "trash"}
    while more := {p[0] for p in posts if p[3] in DEPENDENT and p[5] in gone} - gone:
        gone |= more
    gone_comments = {c[0] for c in comments if c[1] in gone}
    parents, replies = {p[0]: p[5] for p in posts}, {c[0]: c[7] for c in comments}
    for _ in range(2):          # the second call resumes the finished run
        got = {r.table_name: (r.n_removed, r.n_moved) for r in content.empty_post_trash(spark, folder).collect()}
        assert got == {"posts": (len(gone), 5), "postmeta": (len(gone), 0), "comments": (len(gone_comments), 2),
                       "commentmeta": (len(gone_comments), 0), "term_relationships": (2, 0)}
    run = run_for(spark, "empty_post_trash", folder, SweepConfig())
    run.finished()
    assert {r.ID: r.post_parent for r in run.kept("posts").collect()} == {
        k: climbed(parent, parents, gone) for k, parent in parents.items() if k not in gone}
    assert {r.comment_ID: r.comment_parent for r in run.kept("comments").collect()} == {
        k: climbed(parent, replies, gone_comments) for k, parent in replies.items() if k not in gone_comments}


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_newest_revisions_stay(spark, site_dir, limit):
    later = DAY + dt.timedelta(days=1)
    posts = [post(1)] + [post(k, "revision", parent=parent, date=date) for k, parent, date in (
        (2, 1, later), (3, 1, DAY), (4, 1, DAY), (5, 1, None), (6, 0, DAY), (7, 0, None), (8, 77, DAY))]
    folder = site_dir({"posts": posts, "postmeta": [(k, k % 8 + 1, "a", "b") for k in range(40)]})
    got = {r.post_id: (r.n_kept, r.n_removed, r.n_attributes) for r in content.limit_revisions(spark, folder, limit).collect()}
    newest = {1: [2, 4, 3, 5], 0: [6, 7], 77: [8]}
    assert got == {k: (min(limit, len(ids)), len(ids[limit:]), 5 * len(ids[limit:])) for k, ids in newest.items()}
    run = run_for(spark, "limit_revisions", folder, SweepConfig(), limit)
    run.finished()
    assert {r.ID for r in run.kept("posts").collect()} == {1, *(k for ids in newest.values() for k in ids[:limit])}
