"""Reference SQL for DuckDB that states what many jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name over
the source tables, registered as views under their own names. A file whose
first line is ``-- uses: <prelude>`` continues the common table expressions
of ``<prelude>.sql``: ``star`` (calendar, dimensions and fact),
``order_checks`` (parsed and checked order drops), ``product_parse`` (parsed
product drops, category keys and the merged products) and ``order_bookmarks``
(order drops beside their day's bookmark) and ``customer_history``; several are separated by commas. The test suite compares every job
that has such a file with DuckDB's answer.
"""

from __future__ import annotations

import re
from importlib import resources

PRELUDES = ("star", "order_checks", "product_parse", "order_bookmarks", "customer_history")
# Columns whose value is the run time, so no fixed answer exists for them.
UNFIXED_COLUMNS = {"data_quality_log": ("execution_date",)}
_MARK = "-- uses:"
_SAME = "-- same as:"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in PRELUDES
    )


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``.

    A file holding only ``-- same as: <other>`` states that the job returns
    exactly what ``<other>`` returns.
    """
    body = _read(name)
    first, _, rest = body.partition("\n")
    if first.strip().startswith(_SAME):
        return reference_sql(first.strip()[len(_SAME):].strip())
    if first.strip().startswith(_MARK):
        first, *others = (_read(name.strip()) for name in first.strip()[len(_MARK):].split(","))
        # One WITH begins the whole; the preludes after the first go on from it.
        return "\n".join([first, *(re.sub("^WITH ", ", ", other, count=1, flags=re.MULTILINE) for other in others), rest])
    return body
