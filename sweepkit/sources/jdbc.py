"""Reading a site straight from its SQL database over JDBC.

Each table is read in parallel, split on its integer id into `num_partitions` ranges
between the id's minimum and maximum (one small bounds query per table). Unsigned
64-bit ids, which JDBC returns as decimal(20,0), are cast to bigint by the declared
schemas. The driver jar of the database must be on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sweepkit.sources.schemas import DATABASE_NAMES, OPTIONAL_TABLES, REQUIRED_TABLES, TABLE_KEYS, TABLE_SCHEMAS
from sweepkit.sources.site import Site, conform


def read_table(spark: SparkSession, url: str, table: str, key: str | None,
               properties: dict[str, str], num_partitions: int) -> DataFrame:
    """One table, split on `key` into id ranges when a key is given."""
    if not key or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=properties)


def load_site_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                   prefix: str = "", num_partitions: int = 64,
                   names: dict[str, str] | None = None, absent: Sequence[str] = ()) -> Site:
    """A site read from a database; tables open lazily like `load_site`.

    names -- maps a logical table name to the database's name for it when they differ
             (default: prefix + the name that a site's own database uses).
    absent -- optional tables that the database doesn't have; any other that can't be read
              is an error, so that no rule is skipped unnoticed.
    """
    names = names or {}

    def loader(name: str) -> DataFrame | None:
        table = names.get(name, f"{prefix}{DATABASE_NAMES.get(name, name)}")
        key = TABLE_KEYS.get(name, (None,))[0]
        if name in absent:
            return None
        df = read_table(spark, url, table, key, properties, num_partitions)
        return conform(df, name) if name in TABLE_SCHEMAS else df

    all_names = tuple(REQUIRED_TABLES) + tuple(t for t in OPTIONAL_TABLES if t not in REQUIRED_TABLES)
    return Site(spark, loader=loader, names=all_names)
