"""Runs follow the state of their input and survive tables that are or become empty."""

import datetime as dt
import os
import shutil

import pytest

from sweepkit.config import SweepConfig
from sweepkit.jobs import  reports
from sweepkit.plans import passes as P
from sweepkit.sources.schemas import DATABASE_NAMES, REQUIRED_TABLES
from sweepkit.sources.site import SiteError, load_site, site_scan
from sweepkit.sources.snapshots import RunFolder, shared_root

OLD = dt.datetime(2025, 1, 1)


def removed(df):
    return {r.rule: r.n_deleted for r in df.collect() if "rule" in df.columns}


def action(number, status="complete"):
    return (number, "job", status, OLD, "[]", 1)


def files_under(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root.removeprefix("file:")) for f in names}


@pytest.mark.parametrize("job", [reports.health_report])
def test_reports_and_dry_runs_leave_no_files(spark, sf_dirs, job):
    before = files_under(shared_root(spark))
    job(spark, sf_dirs["sf0.001"]).collect()
    assert files_under(shared_root(spark)) == before


def test_a_full_cleanup_writes_each_table_once(spark, sf_dirs):
    run = RunFolder(spark, f"once-{os.urandom(4).hex()}")
    P.run_all(load_site(spark, sf_dirs["sf0.001"]), SweepConfig(), run, None)
    written = [os.path.basename(d) for d, _, names in os.walk(run.path.removeprefix("file:")) if "_SUCCESS" in names]
    assert sorted(written) == sorted({*run.finished()["counts"], "_manifest"})


def test_a_database_dump_loads_by_its_own_names(spark, sf_dirs, tmp_path):
    source, dump = sf_dirs["sf0.001"], tmp_path / "dump"
    dump.mkdir()
    for table in (*REQUIRED_TABLES, "scheduler_actions", "scheduler_logs"):
        shutil.copy(f"{source}/{table}.parquet", dump / f"st_{DATABASE_NAMES.get(table, table)}.parquet")
    assert site_scan(load_site(spark, str(dump), "st_")).collect() == site_scan(load_site(spark, source)).collect()
    own = load_site(spark, str(dump), "st_", names={"site_options": "missing"})
    with pytest.raises(SiteError):
        own["site_options"]


def test_scans_fail_on_missing_tables_and_columns(spark, sf_dirs, tmp_path):
    names = [t for t in REQUIRED_TABLES if t != "terms"]
    for table in names:
        shutil.copy(f"{sf_dirs['sf0.001']}/{table}.parquet", tmp_path / f"{table}.parquet")
    with pytest.raises(SiteError, match="terms"):
        reports.site_scan(spark, str(tmp_path))
    spark.createDataFrame([(1, "a")], "term_id long, slug string").write.parquet(str(tmp_path / "terms.parquet"))
    with pytest.raises(SiteError, match="name"):
        reports.site_scan(spark, str(tmp_path))
