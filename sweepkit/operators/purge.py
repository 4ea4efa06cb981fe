"""Purge rules that are plain predicates: age, status, name patterns, selections.

Predicates are built-in column expressions, so they stay in whole-stage codegen and,
where Parquet can evaluate them (equality, IN, prefix), reach the scan as pushed
filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepkit.functions.stamps import days_before

# Scheduler job states that mean the job is over.
FINISHED_JOB_STATES = ("complete", "failed", "canceled")


class SelectionError(ValueError):
    """A manual request with no items or more items than allowed."""


def finished_jobs_older_than(actions: DataFrame, as_of: dt.datetime, days: int = 7,
                             states: Sequence[str] = FINISHED_JOB_STATES) -> DataFrame:
    """Jobs in a finished state scheduled strictly more than `days` days before as_of.

    States compare exactly ('Complete' and 'cancelled' stay); a NULL date never qualifies.
    """
    return actions.where(F.col("status").isin(list(states)) &
                         (F.col("scheduled_date_gmt") < days_before(as_of, days)))


def embed_cache_pred(pattern: str = "%_oembed_%") -> Column:
    """Attribute keys matching a SQL LIKE pattern; '_' matches any one character."""
    return F.col("meta_key").like(pattern)


def embed_caches(meta: DataFrame, pattern: str = "%_oembed_%") -> DataFrame:
    return meta.where(embed_cache_pred(pattern))


def trashed_pred(state: str = "trash") -> Column:
    return F.col("comment_approved") == state


def trashed_comments(comments: DataFrame) -> DataFrame:
    """Comments in the trash, of any age; 'Trash', spam and other states stay."""
    return comments.where(trashed_pred())


def dirsize_pred(text: str = "dirsize_cache") -> Column:
    """Option names containing the literal text (case-sensitive, '_' literal)."""
    return F.col("option_name").contains(text)


def dirsize_cache(options: DataFrame) -> DataFrame:
    return options.where(dirsize_pred())


def validate_selection(items: Iterable[str], max_items: int, what: str = "items") -> list:
    """Distinct requested items, in request order; rejects empty or oversized requests."""
    out = list(dict.fromkeys(items))
    if not out:
        raise SelectionError(f"no {what} selected")
    if len(out) > max_items:
        raise SelectionError(f"at most {max_items} {what} per request, got {len(out)}")
    return out
