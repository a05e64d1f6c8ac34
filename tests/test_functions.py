import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from ledger_metrics.functions import money, parsing, periods
from ledger_metrics.scaling.scratch import create_small_table
from tests.awkward import BAD_AMOUNT_TEXTS, BAD_TIMESTAMP_TEXTS
from tests.building import create_input_df, collect_tuples, txn


def apply_to_texts(spark, column_fn, texts):
    df = create_small_table(spark, [(text,) for text in texts], "text string")
    return [
        value
        for (value,) in collect_tuples(df.select(column_fn(col("text")).alias("value")))
    ]


def test_rounded_quotient_is_exact(spark):
    randint = random.Random(1).randint
    pairs = [(randint(-2000, 2000), randint(-400, 400)) for _ in range(3000)]
    pairs += [(201, 200), (-201, 200), (10_049_999_999, 10**10), (10**26, 1), (5, 0)]
    decimal_pairs = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = create_small_table(spark, decimal_pairs, "a decimal(38,2), b decimal(38,2)")
    for a, b, rounded in df.withColumn("q", money.rounded_quotient("a", "b")).collect():
        if b == 0:
            assert rounded is None
        else:
            exact = Fraction(a) / Fraction(b)
            hundredths = math.floor(abs(exact) * 100 + Fraction(1, 2))
            assert Fraction(rounded) * 100 == (hundredths if exact > 0 else -hundredths)


def test_total_of_no_rows_is_null_or_zero(spark):
    no_match_filter = col("amount") > 100
    totals_df = create_input_df(spark, [txn("2024-01-01")]).agg(
        money.total(where=no_match_filter),
        money.total_or_zero(where=no_match_filter),
        money.ratio(1, 0),
    )
    assert tuple(totals_df.first()) == (None, 0, None)


def test_timestamps_parse_as_utc_instants(spark):
    expected = {
        "2024-03-10 02:30:00": "2024-03-10 02:30:00",
        "2024-02-29T23:59:59.5": "2024-02-29 23:59:59.500000",
        "2024-02-29T20:00:00-08:00": "2024-03-01 04:00:00",
        "2024-03-01 02:00:00.000001+05:30": "2024-02-29 20:30:00.000001",
        "1970-01-01T00:00:00Z": "1970-01-01 00:00:00",
    }
    assert apply_to_texts(spark, parsing.parse_timestamp, expected) == list(
        expected.values()
    )


def test_amounts_round_half_away_from_zero(spark):
    texts = ["1.005", "-1.005", "+18.90", "1.00499999", "007"]
    assert apply_to_texts(spark, parsing.parse_amount, texts) == [
        1.01,
        -1.01,
        18.9,
        1.0,
        7.0,
    ]


def test_malformed_text_parses_as_null(spark):
    assert set(apply_to_texts(spark, parsing.parse_timestamp, BAD_TIMESTAMP_TEXTS)) == {
        None
    }
    assert set(apply_to_texts(spark, parsing.parse_amount, BAD_AMOUNT_TEXTS)) == {None}


def test_csv_lines_split_on_unquoted_commas(spark):
    expected = {
        "a,,b, c ,": ["a", "", "b", " c ", ""],
        '"a,b","","say ""hi""",x': ["a,b", "", 'say "hi"', "x"],
        '"""",",",': ['"', ",", ""],
        '"' + 'x"",' * 50_000 + '",end': ['x",' * 50_000, "end"],
    }
    assert apply_to_texts(spark, parsing.split_csv_line, expected) == list(
        expected.values()
    )


def test_timestamps_truncate_in_utc_before_and_after_epoch(spark):
    df = create_input_df(
        spark, [txn("1969-12-31 23:59:59.999999"), txn("2024-03-01 00:10:00")]
    )
    truncated_df = df.select(
        periods.utc_date(), periods.utc_month(), periods.utc_hour()
    ).toDF(*"abc")
    assert collect_tuples(truncated_df) == [
        ("1969-12-31", "1969-12-01", "1969-12-31 23:00:00"),
        ("2024-03-01", "2024-03-01", "2024-03-01 00:00:00"),
    ]


def test_calendar_months_between_counts_month_boundaries(spark):
    month_diff = periods.calendar_months_between(
        lit(date(2024, 2, 1)), lit(date(2024, 1, 31))
    )
    assert spark.range(1).select(month_diff).first()[0] == 1


@pytest.mark.parametrize(
    ("start_month", "labels"),
    [(1, ["Q1 2023", "Q2 2023"]), (4, ["Q4 2023", "Q1 2024"])],
)
def test_fiscal_year_is_labeled_by_end_year(spark, start_month, labels):
    df = create_input_df(spark, [txn("2023-03-31 23:59:59"), txn("2023-04-01")])
    labels_df = df.select(periods.fiscal_period("timestamp", start_month))
    assert [row[0] for row in labels_df.collect()] == labels


def test_as_month_accepts_multiple_formats():
    inputs = ["2023-05", "2023-05-31", date(2023, 5, 9), "2023-06-01T01:00:00+02:00"]
    assert {periods.as_month(value) for value in inputs} == {date(2023, 5, 1)}
    assert periods.as_month("2023-05", -5) == date(2022, 12, 1)
