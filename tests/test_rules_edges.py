"""Rule semantics on small hand-written tables (the rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sweepkit.jobs import findings, reports
from sweepkit.operators.integrity import CycleError
from sweepkit.sources.site import SiteError, load_site

T0 = dt.datetime(2020, 1, 1)


def post(i, type_="post", parent=0, status="publish"):
    return (i, 1, T0, type_, status, parent, f"t{i}", f"n{i}")


def comment(i, state="1", parent=0, post_id=1):
    return (i, post_id, "a", T0, "c", state, "comment", parent)


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_orphan_and_duplicate_examples(spark, site_dir):
    d = site_dir({
        "posts": [post(1), post(2)],
        "postmeta": [(10, 1, "k", "x"), (11, 9, "k", "x"), (12, 0, "k", "x"), (13, None, "k", "x"),
                     (1, 1, "k", "a"), (2, 1, "k", "a"), (3, 1, "k", "a"), (4, 1, "k", "A"),
                     (5, 2, "k", "a"), (6, 1, "k", None), (7, 1, "k", None), (8, 1, "k", "")],
    })
    assert ids(findings.orphan_postmeta(spark, d), "meta_id") == [11, 12, 13]
    dups = findings.duplicated_postmeta(spark, d)
    assert ids(dups, "meta_id") == [2, 3, 7]
    assert dups.columns == ["meta_id", "post_id", "meta_key", "meta_value"]
    counts = {r["table_name"]: r for r in reports.duplicate_member_counts(spark, d).collect()}
    assert (counts["postmeta"]["groups"], counts["postmeta"]["members"], counts["postmeta"]["removable"]) == (2, 5, 3)
    assert counts["usermeta"]["members"] == 0


def test_folded_duplicates(spark, site_dir):
    d = site_dir({
        "posts": [post(1)],
        "postmeta": [(1, 1, "color", "Café"), (2, 1, "Color ", "cafe"), (3, 1, "color", "CAFE  "),
                     (4, 1, "size", "Straße"), (5, 1, "SIZE", "strasse"),
                     (6, 1, "k", None), (7, 1, "k", ""), (8, 1, "k", None), (9, 2, "color", "cafe")],
    })
    out = {r["meta_id"]: r["kept_meta_id"] for r in findings.duplicated_postmeta_ci(spark, d).collect()}
    assert out == {2: 1, 3: 1, 5: 4, 8: 6}


def test_variations_one_level(spark, site_dir):
    d = site_dir({"posts": [post(1, "product"), post(2, "product_variation", 1),
                            post(3, "product_variation", 99), post(4, "product_variation", 3),
                            post(5, "product_variation", 0), post(6, "product_variation", 7, "trash"),
                            post(7, "page", 0, "trash")]})
    assert ids(findings.orphaned_variations(spark, d), "ID") == [3, 5]


def test_term_links(spark, site_dir):
    d = site_dir({
        "posts": [post(1)],
        "term_taxonomy": [(1, 1, "category", "", 0, 0), (2, 2, "link_category", "", 0, 0),
                          (3, 3, None, "", 0, 0), (4, 4, "Category", "", 0, 0)],
        "term_relationships": [(1, 1, 0), (5, 1, 0), (5, 2, 0), (5, 3, 0), (5, 4, 0), (6, 77, 0)],
    })
    got = sorted((r[0], r[1]) for r in findings.orphan_term_relationships(spark, d).collect())
    assert got == [(5, 1), (5, 4)]


def test_cache_rules(spark, site_dir):
    opts = [(1, "_transient_timeout_a", "1751327999", "no"), (2, "_transient_a", "v", "no"),
            (3, "_transient_timeout_b", "1.7e9", "no"), (4, "_transient_timeout_c", "1751328000", "no"),
            (5, "_transient_timeout_d", "9999999999x", "no"), (6, "_transient_timeout_e", "junk", "no"),
            (7, "_transient_timeout_f", "", "no"), (8, "_site_transient_timeout_g", " 1751000000", "no"),
            (9, "_site_transient_g", "vv", "no"), (10, "_Transient_timeout_h", "1", "no"),
            (11, "xtransient-timeout-i", "1", "no"), (12, "_transient_j", "alone", "no"),
            (13, "dirsize_cache_x", "1", "no"), (14, "_transient_dirsize_cache_y", "1", "no"),
            (15, "dirsize-cache_z", "1", "no"), (16, "Dirsize_Cache_w", "1", "no")]
    d = site_dir({"site_options": opts})
    assert ids(findings.expired_transients(spark, d), "option_id") == [1, 3, 6, 7, 8]
    assert ids(findings.orphan_transient_timeouts(spark, d), "option_id") == [3, 4, 5, 6, 7]
    ev = {r["option_id"]: r["role"] for r in findings.expired_transients_with_values(spark, d).collect()}
    assert ev == {1: "deadline", 2: "value", 3: "deadline", 6: "deadline", 7: "deadline",
                  8: "deadline", 9: "value"}
    assert ids(findings.dirsize_cache(spark, d), "option_id") == [13, 14]
    inv = {(r["scope"], r["name"]): r for r in findings.transient_inventory(spark, d).collect()}
    assert inv[("local", "a")]["has_value"] and inv[("local", "a")]["expired"]
    assert inv[("local", "j")]["has_deadline"] is False and inv[("local", "j")]["expired"] is False
    assert inv[("site", "g")]["deadline"] == 1751000000.0
    assert ("local", "dirsize_cache_y") in inv


def test_embed_cache_pattern(spark, site_dir):
    keys = ["_oembed_ab12", "_oembed_time_x", "my-oembed-url", "oembed", "_oembed", None, "OEMBED_x_"]
    d = site_dir({"postmeta": [(i, 1, k, "v") for i, k in enumerate(keys)]})
    assert ids(findings.oembed_postmeta(spark, d), "meta_id") == [0, 1, 2]


def test_reparent_example_and_cycle(spark, site_dir):
    d = site_dir({"comments": [comment(1, "1", 0), comment(2, "trash", 1), comment(3, "trash", 2),
                               comment(4, "spam", 3), comment(5, "1", 2), comment(6, "1", 40),
                               comment(7, "trash", 0), comment(8, "0", 7)],
                  "commentmeta": [(1, 2, "k", "v"), (2, 4, "k", "v"), (3, 3, "k", None), (4, 99, "k", "v")]})
    got = sorted(tuple(r) for r in findings.comment_reparent(spark, d).collect())
    assert got == [(4, 3, 1), (5, 2, 1), (8, 7, 0)]
    assert ids(findings.comment_cascade(spark, d), "meta_id") == [1, 3]
    cyc = site_dir({"comments": [comment(2, "trash", 3), comment(3, "trash", 2), comment(4, "1", 3)]})
    with pytest.raises(CycleError):
        findings.comment_reparent(spark, cyc).collect()


def test_missing_tables_and_columns(spark, site_dir, tmp_path):
    d = site_dir({"posts": [post(1)]}, optional=())
    site = load_site(spark, d)
    assert not site.scheduler_enabled
    scan = {r[0]: r[1] for r in reports.site_scan(spark, d).collect()}
    assert scan["scheduler_actions"] == 0 and scan["posts"] == 1
    assert findings.action_scheduler_old(spark, d).count() == 0
    with pytest.raises(SiteError):
        load_site(spark, str(tmp_path / "nowhere"))["posts"]
    with pytest.raises(SiteError):
        load_site(spark, str(tmp_path / "nowhere"), check_required=True)
    bad = tmp_path / "bad"
    spark.range(3).withColumnRenamed("id", "ID").write.parquet(str(bad / "posts.parquet"))
    with pytest.raises(SiteError):
        load_site(spark, str(bad), required=("posts",))["posts"]


def test_size_labels(spark, site_dir):
    opts = [(1, "a", "é", "yes"), (2, "b", "x" * 972, "yes"), (3, "c", "x" * 973, "on"),
            (4, "d", "x" * 1280, "auto"), (5, "e", "x" * 5000, "YES"), (6, "f", "x" * 7000, "")]
    d = site_dir({"site_options": opts})
    top = {r["option_name"]: r["size_label"] for r in reports.autoload_top10(spark, d).collect()}
    assert top == {"a": "2 B", "b": "972 B", "c": "1 KB", "d": "1.3 KB"}
    for size, label in [(0, "0 KB"), (1048524, "1023.9 KB"), (1048525, "1 MB")]:
        rows = [(1, "big", "x" * size, "yes")] if size else [(1, "off", "x", "no")]
        s = reports.autoload_summary(spark, site_dir({"site_options": rows})).first()
        assert s["size_label"] == label
        assert s["status"] == ("Normal" if size == 0 else "Overloaded")
