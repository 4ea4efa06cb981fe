"""Loading a site's tables.

A Site maps logical table names ('posts', 'postmeta', ...) to DataFrames with the
declared schemas of `schemas.py`. Tables are read lazily from Parquet folders or
files (``<dir>/<prefix><name>.parquet``), from the catalog, or handed in directly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepkit.sources.schemas import (DATABASE_NAMES, OPTIONAL_TABLES, REQUIRED_TABLES, SCANNED_TABLES,
                                      TABLE_SCHEMAS, struct_type)


class SiteError(ValueError):
    """A site cannot be cleaned safely: a required table or a declared column is missing."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns of `table` and keep every other column as it is.

    Fails when a declared column is absent. Column names are matched exactly, since
    names such as comment_ID and comment_id belong to different tables.
    """
    declared = TABLE_SCHEMAS[table]
    present = set(df.columns)
    missing = [n for n, _ in declared if n not in present]
    if missing:
        raise SiteError(f"table {table!r} lacks declared column(s) {missing}")
    types = dict(declared)
    return df.select([F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                      for c in df.columns])


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """The Parquet table at `path`, or None where there is no such path. A folder without files
    is an empty table; any other error is the caller's."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA" and table in TABLE_SCHEMAS:
            return spark.read.schema(struct_type(table)).parquet(path)
        raise


class Site:
    """The tables of one site.

    Tables are opened on first use: a job that reads two tables lists and opens only
    those two. `has` checks whether an optional table exists.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame] | None = None,
                 loader=None, names: tuple[str, ...] = ()):
        self.spark = spark
        self.tables: dict[str, DataFrame] = dict(tables or {})
        self._loader = loader
        self._names = tuple(n for n in names if n not in self.tables)
        self._missing: set[str] = set()

    def _load(self, name: str) -> DataFrame | None:
        if name in self.tables:
            return self.tables[name]
        if name in self._missing or self._loader is None or name not in self._names:
            return None
        df = self._loader(name)
        if df is None:
            self._missing.add(name)
            return None
        self.tables[name] = df
        return df

    def has(self, name: str) -> bool:
        return self._load(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        df = self._load(name)
        if df is None:
            raise SiteError(f"site has no table {name!r}")
        return df

    def get(self, name: str) -> DataFrame | None:
        return self._load(name)

    def replace(self, **tables: DataFrame) -> "Site":
        """A new Site with some tables swapped for new snapshots."""
        merged = dict(self.tables)
        merged.update(tables)
        out = Site(self.spark, merged, self._loader, self._names)
        out._missing = set(self._missing)
        return out

    def without(self, *names: str) -> "Site":
        """A new Site that has no such tables."""
        out = self.replace()
        for name in names:
            out.tables.pop(name, None)
            out._missing.add(name)
        return out

    @property
    def scheduler_enabled(self) -> bool:
        """Job-history rules run only when the scheduler tables exist."""
        return self.has("scheduler_actions")

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame],
                    required: tuple[str, ...] = REQUIRED_TABLES) -> "Site":
        missing = [t for t in required if t not in frames]
        if missing:
            raise SiteError(f"required table(s) missing: {missing}")
        return cls(spark, {name: conform(df, name) if name in TABLE_SCHEMAS else df
                           for name, df in frames.items()})


def load_site(spark: SparkSession, source: str, prefix: str = "",
              required: tuple[str, ...] = REQUIRED_TABLES,
              optional: tuple[str, ...] = OPTIONAL_TABLES,
              file_info: bool = False, check_required: bool = False,
              names: dict[str, str] | None = None) -> Site:
    """A site whose tables are read lazily, each on first use.

    source -- a folder holding ``<prefix><table>.parquet`` files or folders, or
              ``catalog:<database>`` to read ``<database>.<prefix><table>`` tables.
    names -- what the source calls a table, where that is not its own name. Without an entry
              a table that is absent is looked for under the name of `DATABASE_NAMES`.
    file_info -- add ``_file``/``_file_size`` columns from Parquet file metadata, used
              to estimate reclaimable bytes per file.

    A missing required table fails when a job first reads it, which is while the job's
    plan is built and before any rule runs (check_required fails at load instead); a
    missing optional table disables the rules that read it. Declared columns are
    checked and cast when a table is opened.
    """
    catalog = source.startswith("catalog:")

    def stored(name: str, kind: str) -> DataFrame | None:
        if catalog:
            full = f"{source[len('catalog:'):]}.{prefix}{name}"
            return spark.table(full) if spark.catalog.tableExists(full) else None
        return _read_parquet(spark, f"{source.rstrip('/')}/{prefix}{name}.parquet", kind)

    def loader(name: str) -> DataFrame | None:
        df = None
        for own in [names[name]] if names and name in names else [name, DATABASE_NAMES.get(name)]:
            df = stored(own, name) if df is None and own else df
        if df is None:
            if name in required:
                raise SiteError(f"required table {name!r} not found under {source!r}")
            return None
        if file_info and not catalog:
            df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.file_size").alias("_file_size"))
        return conform(df, name) if name in TABLE_SCHEMAS else df

    site = Site(spark, loader=loader, names=tuple(dict.fromkeys([*required, *optional])))
    if check_required:
        for name in required:
            site.has(name)
    return site


def site_scan(site: Site, tables: tuple[str, ...] = SCANNED_TABLES) -> DataFrame:
    """Row count of each site table; an absent optional table reports 0 rows.

    One scan per table, all combined into a single job. Counting a Parquet table
    with no columns selected reads only file footers and row-group metadata.
    """
    parts = []
    for name in tables:
        df = site.get(name)
        if df is None:
            parts.append(site.spark.range(1).select(F.lit(name).alias("table_name"),
                                                    F.lit(0).cast("bigint").alias("n_rows")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                         .select(F.lit(name).alias("table_name"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
