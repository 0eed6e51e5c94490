"""DuckDB statements that state, independently of Spark, what a job returns.

Each statement reads the stored tables under their own names (``pin_feed``,
``geo_feed``, ...).  The cleaning statements live beside the cleaning code
(``operators/sql``) and the report statements beside the reports
(``plans/sql``); report statements name the cleaned tables (``clean_pin``,
``clean_geo``, ``clean_user``, ...), which are spliced in as CTEs here.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "operators" / "sql", _HERE / "plans" / "sql", _HERE / "sources" / "sql"]
_CLEANED = ["clean_pin_scaled_followers", "clean_pin_word_sentinels", "clean_pin",
            "clean_geo", "clean_user"]
# Jobs that clean the source tables, not the feeds.
_OVER_SOURCES = ["follower_growth"]


def _read(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            lines = path.read_text().splitlines()
            return "\n".join(l for l in lines if not l.startswith("--")).strip()
    raise KeyError(name)


def available() -> list[str]:
    """Names of all jobs that have a DuckDB statement."""
    return sorted(p.stem for folder in _FOLDERS if folder.exists()
                  for p in folder.glob("*.sql"))


def statement(name: str) -> str:
    """The complete DuckDB statement for one job."""
    body = _read(name)
    if name in _CLEANED:
        return body
    used = [c for c in _CLEANED if re.search(rf"\b{c}\b", body)]
    if not used:
        return body
    ctes = ",\n".join(f"{c} AS (\n{_read(c)}\n)" for c in used)
    if name in _OVER_SOURCES:
        ctes = re.sub(r"\b(pin|geo|user)_feed\b", r"\1_source", ctes)
    if re.match(r"(?is)^\s*with\b", body):
        return "WITH " + ctes + ",\n" + re.sub(r"(?is)^\s*with\b", "", body, count=1)
    return "WITH " + ctes + "\n" + body
