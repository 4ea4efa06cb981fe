"""Where runs write: new table snapshots, tagged removals and the audit trail.

Input tables are never written. Each run owns a folder; a table written by the run
is complete once Spark's `_SUCCESS` marker exists, so a restarted run skips what is
already written and repeats nothing. The folders live under the session's
`spark.checkpoint.dir`, the shared location a cluster names for lineage cuts.
"""

from __future__ import annotations

import hashlib
import json
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Partition column of tagged tables: the rule that removes the row, or KEPT.
REMOVED_BY = "removed_by"
KEPT = "kept"
MANIFEST = "_manifest"
RUN_TAG_CONF = "spark.sweepkit.run.tag"


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder (spark.checkpoint.dir).

    When the session names none (a local test session), a private folder is created
    and set as the checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="sweepkit-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_id_for(spark: SparkSession, job: str, *parts: object) -> str:
    """A deterministic run id: the same job on the same inputs and parameters maps to
    the same run, so a restart resumes it. A session may add a tag to start afresh."""
    tag = spark.conf.get(RUN_TAG_CONF, "")
    digest = hashlib.sha1("|".join(map(str, (job, tag) + parts)).encode()).hexdigest()[:16]
    return f"{job}-{digest}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Spark's file system layer."""
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


class RunFolder:
    """The folder of one run: ``<root>/runs/<run_id>``."""

    def __init__(self, spark: SparkSession, run_id: str, root: str | None = None):
        self.spark = spark
        self.run_id = run_id
        self.root = root or shared_root(spark)
        self.path = f"{self.root}/runs/{run_id}"
        # Schemas of the tables written or resumed here: an empty table has no file to infer one from.
        self._schemas: dict[str, StructType] = {}

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write_once(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                   fmt: str = "parquet") -> str:
        """Write `df` to the run's folder `name` unless a previous attempt finished it."""
        path = self.table_path(name)
        self._schemas[name] = df.schema
        if not is_complete(self.spark, path):
            w = df.write.mode("overwrite").format(fmt)
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.save(path)
        return path

    def finish(self, record: dict) -> dict:
        """Mark the run as complete. `record` says what it did; with the schemas of all tables
        written, it is all that a restart needs."""
        text = json.dumps({"record": record, "schemas": {n: s.jsonValue() for n, s in self._schemas.items()}})
        self.spark.range(1).select(F.lit(text).alias("value")).coalesce(1) \
            .write.mode("overwrite").text(self.table_path(MANIFEST))
        return record

    def finished(self) -> dict | None:
        """The record of a complete run, whose tables can then be read; None for any other."""
        if not is_complete(self.spark, self.table_path(MANIFEST)):
            return None
        found = json.loads(self.spark.read.text(self.table_path(MANIFEST)).first()[0])
        self._schemas |= {n: StructType.fromJson(s) for n, s in found["schemas"].items()}
        return found["record"]

    def write_tagged(self, name: str, tagged: DataFrame) -> str:
        """Write a table tagged with REMOVED_BY, partitioned by it.

        The kept rows land in ``<path>/removed_by=kept`` with exactly the table's own
        columns: that folder is the new snapshot. Removed rows land beside it, one folder
        per rule, which gives per-rule counts from file metadata alone.
        """
        # Few distinct values: write them with concurrent writers per task instead of
        # sorting every task's rows by the partition column first.
        conf = self.spark.conf
        before = conf.get("spark.sql.maxConcurrentOutputFileWriters")
        conf.set("spark.sql.maxConcurrentOutputFileWriters", "32")
        try:
            return self.write_once(name, tagged, partition_by=[REMOVED_BY])
        finally:
            conf.set("spark.sql.maxConcurrentOutputFileWriters", before)

    def kept(self, name: str) -> DataFrame:
        return self.read(name).where(F.col(REMOVED_BY) == KEPT).drop(REMOVED_BY)

    def tagged(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.table_path(name))
