"""Cache entries with expiry: a value row '<prefix>X' and a deadline row
'<prefix>timeout_X' in the options table, paired by name.

Prefixes are literal and case-sensitive. The deadline is read leniently (its numeric
prefix; junk reads as 0, so it counts as expired).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepkit.functions.text import byte_length, leading_number

# (deadline prefix, value prefix) for per-site and network-wide caches.
CACHE_PREFIXES = (("_transient_timeout_", "_transient_"),
                  ("_site_transient_timeout_", "_site_transient_"))


def is_deadline() -> Column:
    n = F.col("option_name")
    cond = None
    for dp, _ in CACHE_PREFIXES:
        cond = n.startswith(dp) if cond is None else cond | n.startswith(dp)
    return cond


def paired_value_name() -> Column:
    """For a deadline row, the name of its value row; NULL for other rows."""
    n = F.col("option_name")
    expr = None
    for dp, vp in CACHE_PREFIXES:
        e = F.concat(F.lit(vp), F.substring(n, len(dp) + 1, 1 << 30))
        expr = F.when(n.startswith(dp), e) if expr is None else expr.when(n.startswith(dp), e)
    return expr


def deadline_value() -> Column:
    return leading_number("option_value")


def expired_deadlines(options: DataFrame, as_of_epoch: int) -> DataFrame:
    """Deadline rows whose deadline is strictly below `as_of_epoch`, plus `deadline`."""
    d = options.where(is_deadline()).withColumn("deadline", deadline_value())
    return d.where(F.col("deadline") < F.lit(float(as_of_epoch)))


def unpaired_deadlines(options: DataFrame) -> DataFrame:
    """Deadline rows with no row named like their value; a value alone is never touched."""
    d = options.where(is_deadline()).withColumn("__pair", paired_value_name())
    names = options.select(F.col("option_name").alias("__name"))
    return d.join(names, d["__pair"] == names["__name"], "left_anti").drop("__pair")


def expired_with_values(options: DataFrame, as_of_epoch: int) -> DataFrame:
    """Expired deadline rows (role 'deadline') and the value rows they pair with
    (role 'value'), each row once."""
    exp = expired_deadlines(options, as_of_epoch).drop("deadline")
    pairs = exp.select(paired_value_name().alias("__pair"))
    values = options.join(pairs, options["option_name"] == pairs["__pair"], "left_semi")
    values = values.join(exp.select(F.col("option_id").alias("__did")),
                         F.col("option_id") == F.col("__did"), "left_anti")
    return exp.withColumn("role", F.lit("deadline")) \
        .unionByName(values.withColumn("role", F.lit("value")))


def cache_inventory(options: DataFrame, as_of_epoch: int) -> DataFrame:
    """One row per (scope, name) of cache rows: has_value, has_deadline, deadline,
    expired and value_bytes. The longest matching prefix decides the role."""
    n = F.col("option_name")
    # Longest prefix first.
    prefixes = [("_site_transient_timeout_", "site", True),
                ("_transient_timeout_", "local", True),
                ("_site_transient_", "site", False),
                ("_transient_", "local", False)]
    scope = name = role = None
    for p, sc, dl in prefixes:
        cond = n.startswith(p)
        rest = F.substring(n, len(p) + 1, 1 << 30)
        scope = F.when(cond, sc) if scope is None else scope.when(cond, sc)
        name = F.when(cond, rest) if name is None else name.when(cond, rest)
        role = F.when(cond, F.lit(dl)) if role is None else role.when(cond, F.lit(dl))
    rows = options.where(n.startswith("_transient_") | n.startswith("_site_transient_")) \
        .select(scope.alias("scope"), name.alias("name"), role.alias("is_deadline"),
                deadline_value().alias("__d"), byte_length("option_value").alias("__b"))
    g = rows.groupBy("scope", "name").agg(
        F.max(~F.col("is_deadline")).alias("has_value"),
        F.max(F.col("is_deadline")).alias("has_deadline"),
        F.max(F.when(F.col("is_deadline"), F.col("__d"))).alias("deadline"),
        F.max(F.when(~F.col("is_deadline"), F.col("__b"))).cast("bigint").alias("value_bytes"))
    return g.select("scope", "name", "has_value", "has_deadline", "deadline",
                    F.coalesce(F.col("deadline") < F.lit(float(as_of_epoch)), F.lit(False))
                    .alias("expired"), "value_bytes")
