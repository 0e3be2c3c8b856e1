"""Access to the SQL statements shipped beside the jobs.

Some jobs come with an equivalent plain-SQL statement over the raw tables
(registered as views under their table names). They document what the job
computes and let the test-suite check the DataFrame plan against an
independent engine.
"""

from __future__ import annotations

from importlib import resources


def statement(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``batchwright.<package>``."""
    return resources.files(f"batchwright.{package}").joinpath(f"{name}.sql").read_text(encoding="utf-8")
