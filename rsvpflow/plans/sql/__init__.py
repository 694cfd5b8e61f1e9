"""DuckDB statements of what several jobs return, over the same tables registered as views
(``rsvp_log``, ``feed_lines``, ``us_states``, ``report_files``). They state results with
different machinery from the Spark jobs, for testing. Report windows use the jobs' default
``as_of`` of 2026-05-15 09:30 UTC."""

from __future__ import annotations

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
