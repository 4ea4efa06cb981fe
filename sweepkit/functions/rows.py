"""Small literal tables built inside the JVM.

Reports of a few counts, audit entries and capped batches are tiny tables known on the
driver. Building them from literals keeps them out of Python workers entirely.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _lit(v, dtype: T.DataType):
    if v is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(v.isoformat(sep=" ") if isinstance(v, dt.datetime) else str(v)).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit(v.isoformat() if isinstance(v, dt.date) else str(v)).cast(dtype)
    return F.lit(v).cast(dtype)


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of the given rows with the given schema, built from literals."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[_lit(v, f.dataType).alias(f.name) for v, f in zip(r, schema.fields)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])
