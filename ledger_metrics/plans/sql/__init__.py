"""DuckDB reference queries over the input tables, giving each job's output with default parameters.

The queries favour readability over performance, and the tests compare the Spark jobs against them.
They assume the UTC time zone. Before rounding a quotient, they scale both operands to integers so
that exact halves are not lost to floating-point error.
"""

from importlib.resources import files


def load_sql_definitions() -> dict[str, str]:
    """Load the available reference queries, keyed by job name."""
    sql_files = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return dict(
        sorted((p.name.removesuffix(".sql"), p.read_text("utf-8")) for p in sql_files)
    )
