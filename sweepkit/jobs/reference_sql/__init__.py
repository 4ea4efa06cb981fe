"""Reference SQL of the jobs, for DuckDB over the same tables registered as views
under their names. Each file states what one job returns, phrased independently of
the Spark code (NOT EXISTS instead of anti joins, window minima instead of group
joins, recursive CTEs instead of pointer doubling); tests compare the two."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, one per .sql file in this folder."""
    out = {}
    for f in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
