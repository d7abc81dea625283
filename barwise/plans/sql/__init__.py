"""SQL that states what the jobs return, over the input tables, for DuckDB.

A file may start with ``-- with: a, b``: the named expressions of ``shared/a.sql`` and
``shared/b.sql`` then come before its own text.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).resolve().parent
HEADER = "-- with: "


def names() -> list[str]:
    return sorted(p.stem for p in FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """The whole SQL statement for job ``name``."""
    text = (FOLDER / f"{name}.sql").read_text()
    if not text.startswith(HEADER):
        return text
    first, _, rest = text.partition("\n")
    shared = [(FOLDER / "shared" / f"{part}.sql").read_text().rstrip() for part in first.removeprefix(HEADER).split(", ")]
    return "WITH RECURSIVE " + ",\n".join(shared) + "\n" + rest
