"""Randomized laws: duplicate and orphan rules against brute force, and independence
from partitioning. Rows are generated by hypothesis for the tests."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sweepkit.operators import dedup, integrity

SCHEMA = "meta_id bigint, post_id bigint, meta_key string, meta_value string"

owner = st.one_of(st.none(), st.integers(0, 4))
text = st.one_of(st.none(), st.sampled_from(["", "a", "A", "a ", "é", "é", "x" * 50]))
rows = st.lists(st.tuples(owner, text, text), min_size=0, max_size=40)


def brute_duplicates(data):
    groups = defaultdict(list)
    for i, (o, k, v) in enumerate(data):
        groups[(o, k, v)].append(i)
    return sorted(i for ids in groups.values() if len(ids) > 1 for i in ids if i != min(ids))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_duplicates_match_brute_force(spark, data):
    df = spark.createDataFrame([(i, o, k, v) for i, (o, k, v) in enumerate(data)], SCHEMA)
    got = sorted(r[0] for r in dedup.duplicates(df, ["post_id", "meta_key", "meta_value"], "meta_id")
                 .select("meta_id").collect())
    assert got == brute_duplicates(data)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.sets(st.integers(0, 4)))
def test_orphans_match_brute_force(spark, data, parents):
    df = spark.createDataFrame([(i, o, k, v) for i, (o, k, v) in enumerate(data)], SCHEMA)
    posts = spark.createDataFrame([(p,) for p in parents], "ID bigint")
    got = sorted(r[0] for r in integrity.orphans(df, posts, "post_id", "ID").select("meta_id").collect())
    assert got == sorted(i for i, (o, _, _) in enumerate(data) if o is None or o not in parents)


def test_results_do_not_depend_on_partitioning(spark, sf_dirs):
    from sweepkit.jobs import findings, reports
    d = sf_dirs["sf0.001"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((sorted(tuple(r) for r in reports.health_report(spark, d).collect()),
                            sorted(r[0] for r in findings.duplicated_usermeta(spark, d).select("umeta_id")
                                   .repartition(int(n)).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
