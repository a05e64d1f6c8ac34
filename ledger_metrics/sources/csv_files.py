"""Reading and writing CSV exports with header rows.

Spark's CSV source maps fields by position and uses one header for all files. Headers vary between
exports, so files are read as numbered lines and each file's fields are mapped using its own header.
Large files are split across tasks like any other text input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ledger_metrics.filesystem import Location
from ledger_metrics.functions.parsing import has_unclosed_quote, split_csv_line
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.sequences import (
    KeyedSequences,
    count_before,
    next_non_null,
    previous_non_null,
)
from ledger_metrics.scaling.skew import look_up
from ledger_metrics.schema import LEDGER_COLUMNS
from ledger_metrics.session import with_fixed_splits
from ledger_metrics.sources.inputs import read_input

# RFC 4180 quoting, no whitespace trimming, and UTC timestamps with microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
# Nulls are written as empty fields and empty strings as "". Spark only distinguishes them on read
# if `nullValue` is something else, so use a sentinel that no export contains.
_READ_BACK_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class ParsedExports:
    """Parsed CSV files.

    `files` has one row per file, including header-only files: `file_name` and `header`.
    `records` has one row per non-empty data line: `file_name`, `line_no`, the requested fields as
    strings, and `surplus_fields`. Empty or missing fields are null.
    """

    files: DataFrame
    records: DataFrame


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. File names sort in row order."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` losslessly."""
    return spark.read.schema(schema).options(**_READ_BACK_OPTIONS).csv(path)


def read_exports(
    spark: SparkSession,
    source: str,
    multiline: bool = False,
    columns: Sequence[str] = LEDGER_COLUMNS,
) -> ParsedExports:
    """Parse a CSV file, a directory of CSV files, or a directory's `export_lines` table.

    Set `multiline` if quoted fields may contain line breaks. Raises FileNotFoundError if the path
    does not exist.
    """
    location = Location(spark, source)
    if not location.exists():
        raise FileNotFoundError(f"no CSV exports at {source}")
    if not location.is_file() and (location / "export_lines.parquet").exists():
        lines_df = read_input(spark, source, "export_lines")
        return parse_lines(
            merge_multiline_records(lines_df) if multiline else lines_df, columns
        )
    lines_df, first_lines_df = read_lines(spark, source)
    if multiline:
        # Merge before stripping to preserve carriage returns inside quoted fields.
        return parse_lines(
            _strip_trailing_carriage_returns(merge_multiline_records(lines_df)), columns
        )
    return parse_lines(
        _strip_trailing_carriage_returns(lines_df),
        columns,
        _strip_trailing_carriage_returns(first_lines_df),
    )


def _strip_trailing_carriage_returns(lines_df: DataFrame) -> DataFrame:
    text = col("line_text")
    stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return lines_df.withColumn("line_text", stripped)


def read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return all lines under a path and the first line of each file.

    Both DataFrames have `file_name` (relative to `path`), `line_no` (1-based) and `line_text`. The
    second also has each file's line count in `lines`. Lines are delimited by line feeds. They are
    numbered within each input split, then offset by the line counts of the file's preceding splits,
    which are computed in an initial pass.
    """
    text_df = with_fixed_splits(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("url"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line_text"),
        )
    )
    root = Location(spark, path).qualified()
    depth = len([part for part in root.path.split("/") if part]) - root.is_file()
    relative_url = regexp_replace("url", rf"\A([^/]+/+){{{depth}}}", "")
    cumulative_lines = F.sum("lines").over(Window.partitionBy("url").orderBy("split"))
    splits_df = materialize(
        text_df.groupBy("url", "split")
        .agg(
            count("*").alias("lines"),
            F.max("row").alias("last_row"),
            min_by(when(col("split") == 0, col("line_text")), "row").alias(
                "first_line"
            ),
        )
        .withColumns(
            {
                "file_name": url_decode(replace(relative_url, lit("+"), lit("%2B"))),
                "offset": cumulative_lines - col("last_row"),
                "lines": F.sum("lines").over(Window.partitionBy("url")),
            }
        )
    )
    lines_df = text_df.join(splits_df, ["url", "split"]).select(
        "file_name", (col("row") + col("offset")).alias("line_no"), "line_text"
    )
    first_lines_df = splits_df.filter("split = 0").select(
        "file_name",
        lit(1).alias("line_no"),
        col("first_line").alias("line_text"),
        "lines",
    )
    return lines_df, first_lines_df


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each record with line breaks in quoted fields into its first line.

    A quote only opens a quoted field at the start of the field. A field that is still unclosed at
    the end of the file is treated as unquoted, so the lines after it are not merged.
    """
    start_line = col("first")
    end_line = col("last")
    spans_df = materialize(_find_multiline_records(lines_df)).select(
        "file_name",
        start_line,
        explode(sequence(start_line, end_line)).alias("line_no"),
    )
    if spans_df.isEmpty():
        return lines_df
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_df = (
        lines_df.join(spans_df, ["file_name", "line_no"])
        .groupBy("file_name", "first")
        .agg(array_join(sorted_lines, "\n").alias("line_text"))
        .withColumnRenamed("first", "line_no")
    )
    return lines_df.join(spans_df, ["file_name", "line_no"], "left_anti").unionByName(
        merged_df
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` line numbers of each multiline record.

    Each line is parsed from both initial states: outside and inside a quoted field. If both give
    the same final state, the line resets the quote state to that value. Otherwise it toggles the
    state or, like any line without quotes, leaves it unchanged. The state at any line therefore
    follows from the most recent reset and the parity of the toggles since.
    """
    text = col("line_text")
    opens_quote = col("opens")
    stays_quoted = col("stays")
    transitions_df = materialize(
        lines_df.filter(text.contains('"'))
        .select(
            "file_name",
            col("line_no").alias("first"),
            has_unclosed_quote(text).alias("opens"),
            has_unclosed_quote(concat(lit('"'), text)).alias("stays"),
        )
        .filter(opens_quote | ~stays_quoted)
    )
    sequences = KeyedSequences(transitions_df, ["file_name"], ["first"])
    toggle_count = col("flips")
    toggles_df = sequences.scan(
        transitions_df, flips=count_before(opens_quote & ~stays_quoted)
    )
    reset_offset = when(
        opens_quote == stays_quoted, toggle_count + opens_quote.cast("int")
    )
    states_df = sequences.scan(toggles_df, base=previous_non_null(reset_offset))
    starts_in_quotes = (zeroifnull("base") + toggle_count) % 2 == 1
    boundaries_df = states_df.filter(
        when(starts_in_quotes, ~stays_quoted).otherwise(opens_quote)
    )
    return sequences.scan(
        boundaries_df, last=next_non_null(col("first")), keep=~starts_in_quotes
    )


def parse_lines(
    lines_df: DataFrame,
    columns: Sequence[str] = LEDGER_COLUMNS,
    first_lines_df: DataFrame | None = None,
) -> ParsedExports:
    """Parse numbered CSV lines, mapping fields to columns by exact header name.

    Each file's lowest-numbered line is its header. Pass `first_lines_df` from `read_lines` to avoid
    an extra scan.
    """
    if first_lines_df is None:
        first_lines_df = lines_df.withColumn("lines", lit(1))
    header = split_csv_line(min_by("line_text", "line_no")).alias("header")
    files_df = materialize(
        first_lines_df.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line"), header, F.sum("lines").alias("lines")
        )
        .withColumns(
            {
                "width": size("header"),
                "indexes": array(
                    *(array_position("header", name) - 1 for name in columns)
                ),
            }
        )
    )
    field_cols = [
        nullif(get("fields", col("indexes")[i].cast("int")), lit("")).alias(name)
        for i, name in enumerate(columns)
    ]
    # Split inside a generator so the optimizer does not inline it into every downstream filter.
    fields = explode(array(split_csv_line(col("line_text"))))
    has_extra_fields = (size("fields") > col("width")).alias("surplus_fields")
    records_df = (
        lines_df.filter(col("line_text") != "")
        .transform(look_up, files_df, "file_name", hot="lines")
        .filter(col("line_no") > col("header_line"))
        .withColumn("fields", fields)
        .select("file_name", "line_no", *field_cols, has_extra_fields)
    )
    return ParsedExports(files_df.select("file_name", "header"), records_df)
