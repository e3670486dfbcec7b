"""Reference DuckDB queries that define the expected output of some corpus jobs. Tests compare against them."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    return files("recordsync.llm").joinpath("sql", f"{name}.sql").read_text()
