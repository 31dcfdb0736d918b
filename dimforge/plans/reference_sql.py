"""DuckDB reference SQL for the queries, kept beside their code as ``.sql`` files.

The tests run each file on DuckDB over the same Parquet tables and compare the
result with the Spark query. Files may use two placeholders, expanded here:

* ``{{FEED_CHECKS}}``: shared CTEs ``cleaned``, ``checked`` and ``accepted``
  with the cleaning and validation rules (written out once in
  ``feed_checks.sql``);
* ``{{WS}}``: a SQL string expression holding the stripped whitespace set.
"""

from __future__ import annotations

from pathlib import Path

from dimforge.functions.text import DATE_SHAPE, EMAIL_SHAPE, WHITESPACE_CODE_POINTS
from dimforge.plans.patients import FEED_COLUMNS

_HERE = Path(__file__).parent
# Folders holding reference SQL beside the queries' code.
_FOLDERS = (_HERE, _HERE.parent / "streaming", _HERE.parent / "sources")

WS_SQL = "(" + " || ".join(f"chr({cp})" for cp in WHITESPACE_CODE_POINTS) + ")"


def _expand(text: str) -> str:
    if "{{FEED_CHECKS}}" in text:
        text = text.replace("{{FEED_CHECKS}}", (_HERE / "feed_checks.sql").read_text().strip())
    cleaned = ",\n    ".join(f"nullif(trim({c}, {{{{WS}}}}), '') AS {c}" for c in FEED_COLUMNS)
    text = text.replace("{{CLEANED_COLUMNS}}", cleaned)
    text = text.replace("{{WS}}", WS_SQL)
    text = text.replace("{{EMAIL}}", EMAIL_SHAPE).replace("{{DATE}}", DATE_SHAPE)
    return text


def _file(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise FileNotFoundError(f"no reference SQL for {name!r}")


def reference_sql(name: str) -> str:
    """The DuckDB SQL text stating what query ``name`` returns."""
    return _expand(_file(name).read_text())


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql")
                  if p.stem != "feed_checks")
