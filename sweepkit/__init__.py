"""sweepkit: relational data hygiene on Spark.

Finds and removes orphaned rows, duplicated attributes, expired cache entries and
stale job history in the tables of a content site; profiles keys, value sizes and
storage; runs the rules as ordered pipelines that write new table snapshots and an
audit trail. Every operator is a plain DataFrame transformation.
"""

from sweepkit.config import SweepConfig

__all__ = ["SweepConfig"]
