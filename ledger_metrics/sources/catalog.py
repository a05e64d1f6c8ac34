"""Catalog helpers that expose stored tables as SQL views."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist."""
    location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(name)}{location_clause}"
    )


def replace_view(
    spark: SparkSession,
    view: Sequence[str],
    schema: StructType,
    partition_column: str | None,
    parts: Sequence[tuple[str, Sequence[str], Sequence[str] | None]],
) -> None:
    """Create or replace a view over a union of Parquet parts.

    `view` is (namespace, name), and each part is (path, columns, partitions). Replacing the
    definition is a single catalog operation, so SQL readers also never see a mix of two versions.
    Column descriptions become the view's column comments.
    """

    def build_select_clause(available_columns: Sequence[str]) -> str:
        expressions = [
            (
                _quote_identifier(c.name)
                if c.name in available_columns
                else f"CAST(NULL AS {c.dataType.simpleString()}) AS {_quote_identifier(c.name)}"
            )
            for c in schema
        ]
        return f"SELECT {', '.join(expressions)}"

    queries = []
    for path, columns, partitions in parts:
        query = f"{build_select_clause(columns)} FROM parquet.{_quote_identifier(path)}"
        if partition_column:
            sql_type = schema[partition_column].dataType.simpleString()
            values = ", ".join(
                f"CAST({_quote_literal(value)} AS {sql_type})" for value in partitions
            )
            query += f" WHERE {_quote_identifier(partition_column)} IN ({values})"
        queries.append(query)
    view_query = " UNION ALL ".join(queries) or f"{build_select_clause(())} WHERE false"
    column_defs = ", ".join(
        f"{_quote_identifier(c.name)} COMMENT {_quote_literal(c.metadata.get('comment', ''))}"
        for c in schema
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {'.'.join(map(_quote_identifier, view))} ({column_defs}) AS {view_query}"
    )
