"""Run parameters shared by every rule and pipeline."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Taxonomies whose term links point at objects that are not posts (link
# categories and translation groups); their links are never orphans.
DEFAULT_EXCLUDED_TAXONOMIES = ("link_category", "term_language", "term_translations")


@dataclass(frozen=True)
class SweepConfig:
    """Parameters of one cleanup run.

    as_of      -- the run's clock, a UTC wall-clock time; every age and expiry compares with it.
    timezone   -- the site's local time zone, used for display times and log stamps.
    shop       -- whether the shop extension is installed (enables the variation rule).
    multisite  -- whether users are shared across sites (disables the weekly user rules).
    site_id    -- the site's id in the audit table.
    """

    as_of: dt.datetime = dt.datetime(2025, 7, 1, 0, 0, 0)
    timezone: str = "Europe/Paris"
    shop: bool = True
    multisite: bool = False
    site_id: int = 1
    excluded_taxonomies: tuple[str, ...] = field(default=DEFAULT_EXCLUDED_TAXONOMIES)
    oembed_pattern: str = "%_oembed_%"
    job_retention_days: int = 7
    audit_retention_days: int = 90

    @property
    def as_of_epoch(self) -> int:
        """as_of as epoch seconds (as_of is UTC)."""
        return int(self.as_of.replace(tzinfo=dt.timezone.utc).timestamp())

    def with_(self, **changes) -> "SweepConfig":
        return replace(self, **changes)
