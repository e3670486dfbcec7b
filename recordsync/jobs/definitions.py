"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than scale.

The jobs never run this SQL; the tests use it to verify their results. A file in ``sql/`` may begin
with ``-- uses: a, b`` to include queries from ``sql/shared/`` as CTEs, and may use the macro
``@name(column)`` to inline the expression in ``sql/shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files("recordsync.jobs") / "sql"


def _read_sql(*path: str) -> str:
    return _SQL_DIR.joinpath(*path).read_text(encoding="utf-8").strip()


def _resolve_query_dependencies(sql: str) -> list[str]:
    """Return the names of the shared queries that ``sql`` transitively depends on, in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    names = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for name in names
            for dep in [
                *_resolve_query_dependencies(_read_sql("shared", f"{name}.sql")),
                name,
            ]
        )
    )


def list_sql_jobs() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def get_job_sql(job_name: str) -> str:
    """Return a job's reference SQL as one self-contained statement over the input tables."""
    return expand_sql(_read_sql(f"{job_name}.sql"))


def expand_sql(sql: str) -> str:
    """Prepend the shared queries that ``sql`` depends on as CTEs and expand its macros."""
    ctes = [
        f"{name} AS (\n{_read_sql('shared', f'{name}.sql')}\n)"
        for name in _resolve_query_dependencies(sql)
    ]
    statement = (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql
    )
    return re.sub(
        r"@(\w+)\(([\w.]+)\)",
        lambda match: _read_sql("shared", f"{match[1]}.sql").replace(
            "$value", match[2]
        ),
        statement,
    )
