"""Jobs that hand a cleaned site on to a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.config import SweepConfig
from sweepkit.functions.rows import literal_rows
from sweepkit.jobs.common import DEFAULT_CONFIG, run_for, site_for
from sweepkit.operators.sizing import writing
from sweepkit.plans import passes as P
from sweepkit.plans import transfer


@writing
def write_back_batches(spark: SparkSession, site_dir: str, cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """The changes of a full cleanup in batches to replay on the live database, in any order:
    table_name, action, batch, ids and ids2. The batches are written to a new folder."""
    site = site_for(spark, site_dir, term_attributes=True)
    run = run_for(spark, "write_back_batches", site_dir, cfg)
    record = run.finished()
    if record is None:
        P.run_all(site, cfg, run, None)
        record = run.finished()
    run.write_once("batches", transfer.in_batches(transfer.cleanup_changes(record, run, site)))
    return run.read("batches")


@writing
def consistent_site_copy(spark: SparkSession, site_dir: str, cfg: SweepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Copy the site so that every reference resolves. Returns table_name, n_removed, n_reset (kept
    rows with a reference set to 0) and n_kept."""
    run = run_for(spark, "consistent_site_copy", site_dir, cfg)
    record = run.finished()
    if record is None:
        rows = []
        for table, df in transfer.consistent_tables(site_for(spark, site_dir, term_attributes=True), cfg).items():
            run.write_once(table, df, partition_by=["kept", "reset"])
            n = {(r.kept, r.reset): r["count"] for r in run.read(table).groupBy("kept", "reset").count().collect()}
            rows.append((table, n.get((False, False), 0), n.get((True, True), 0), n.get((True, True), 0) + n.get((True, False), 0)))
        record = run.finish({"rows": rows})
    return literal_rows(spark, [tuple(r) for r in record["rows"]], "table_name string, n_removed bigint, n_reset bigint, n_kept bigint")
