"""SQL statements of what some jobs return, for testing the Spark jobs.

Each ``sql/NAME.sql`` file states one job's result in DuckDB SQL over the
source tables, registered as views under their names (``match_files``,
``seed_lines``, ...).  The SQL is written independently of the Spark code:
it reads the JSON text with DuckDB's own JSON functions and flat joins, so
agreement between the two is evidence that both follow the same rules.

A file may start with ``-- uses: a, b``: the named files are shared building
blocks (such as the player rows) that :func:`expected_sql` places in front
of the statement as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first.removeprefix("-- uses:").split(",") if u.strip())
    return uses, text


def _blocks(name: str, order: list[str]) -> None:
    for dep in _read(name)[0]:
        if dep not in order:
            _blocks(dep, order)
            order.append(dep)


def expected_sql(name: str) -> str:
    """The complete DuckDB statement for ``name``, building blocks included."""
    order: list[str] = []
    _blocks(name, order)
    body = _read(name)[1]
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep)[1].rstrip()}\n)" for dep in order)
    # A statement with common table expressions of its own continues the list.
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if code[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{code[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all statements; building blocks are results of their own too."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))
