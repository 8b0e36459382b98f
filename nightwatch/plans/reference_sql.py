"""Reference SQL (DuckDB) stating what queries return, for testing the Spark plans.

Each query's statement lives in ``sql/<name>.sql``.  A statement may use the
shared building blocks in the same folder (``_parsed_logs``, ``valid_logs``,
``_threats`` ...) by name; its first line lists them as ``-- uses: a, b``.
``reference_sql(name)`` returns one self-contained statement over the stored
tables registered as views under their own names.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_read(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The self-contained DuckDB statement for query ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = "\n".join(line for line in _read(name).strip().rstrip(";").splitlines() if not line.startswith("--"))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d).strip().rstrip(';')}\n)" for d in deps)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Queries that have a reference statement; building blocks start with an underscore."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
