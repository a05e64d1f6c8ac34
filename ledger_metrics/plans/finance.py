"""Financial statements, efficiency ratios and planning reports."""

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.operators import efficiency, planning, statements
from ledger_metrics.operators.statements import STATEMENT_GRAINS, TREND_GRAINS
from ledger_metrics.sources.inputs import read_input, read_ledger


def monthly_revenue_in_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = "2023-01-01",
    end: str | None = "2023-12-31",
) -> DataFrame:
    """Compute monthly net revenue between `start` and `end`. Dates are interpreted as midnight."""
    return statements.monthly_revenue(read_ledger(spark, data_dir), start, end)


def revenue_trend(
    spark: SparkSession, data_dir: str, *, grains: tuple[str, ...] = TREND_GRAINS
) -> DataFrame:
    """Compute revenue and period-over-period growth at grains from hourly to yearly."""
    return statements.revenue_trend(read_ledger(spark, data_dir), grains)


def income_statement(
    spark: SparkSession, data_dir: str, *, grains: tuple[str, ...] = STATEMENT_GRAINS
) -> DataFrame:
    """Compute profit and loss by month, quarter and year, with expenses by category."""
    return statements.income_statement(read_ledger(spark, data_dir), grains)


def income_statement_by_fiscal_period(
    spark: SparkSession, data_dir: str, *, fiscal_start_month: int = 2
) -> DataFrame:
    """Compute profit and loss by fiscal quarter and year. Fiscal years are labelled by end year."""
    return statements.fiscal_income_statement(
        read_ledger(spark, data_dir), fiscal_start_month
    )


def cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cash inflows and outflows per month and payment status."""
    return statements.cash_flow(read_ledger(spark, data_dir))


def gross_margin(
    spark: SparkSession,
    data_dir: str,
    *,
    fill_missing: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Compute monthly gross profit and margin after direct service costs."""
    return efficiency.gross_margin(read_ledger(spark, data_dir), fill_missing, by)


def quick_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    fill_missing: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Compute the monthly ratio of revenue gained to revenue lost."""
    return efficiency.quick_ratio(read_ledger(spark, data_dir), fill_missing, by)


def efficiency_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin and quick ratio per region and month, even if a component is missing."""
    return efficiency.efficiency_ratios(read_ledger(spark, data_dir), by=["region"])


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completed revenue and spend to budget by month, category and region."""
    budget_lines = read_input(spark, data_dir, "budget_lines")
    return planning.budget_vs_actual(read_ledger(spark, data_dir), budget_lines)


def pricing_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate recurring revenue under what-if price changes, including the resulting churn."""
    scenarios = read_input(spark, data_dir, "price_scenarios")
    return planning.pricing_scenarios(read_ledger(spark, data_dir), scenarios)
