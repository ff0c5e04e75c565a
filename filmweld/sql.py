"""Reference SQL implementations of the jobs, written for DuckDB over the raw tables.

The queries use brute-force pairwise comparisons, so they are slow but easy to review. The tests
compare each job with its reference query, stored in the ``sql`` directory of the job's package.
"""

from __future__ import annotations

from importlib.resources import files

_PACKAGES = ("plans", "streaming")


def with_typed_views(query: str) -> str:
    """Wrap ``query`` so that it can reference the views defined in ``_typed_tables.sql``."""
    views = (files("filmweld") / "plans" / "sql" / "_typed_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{views}\nSELECT * FROM (\n{query}\n)"


def load_statements() -> dict[str, str]:
    """Load all reference queries, including the typed views, keyed by job name."""
    paths = [
        path
        for package in _PACKAGES
        for path in (files("filmweld") / package / "sql").iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): with_typed_views(
            path.read_text(encoding="utf-8")
        )
        for path in sorted(paths, key=lambda path: path.name)
        if not path.name.startswith("_")
    }
