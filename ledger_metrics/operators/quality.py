"""Data quality rules, with a ledger-wide scorecard and per-rule violation reports.

Label values are open-ended, so the allowed values are passed in: `domains` is either a DataFrame
of (`column_name`, `allowed_value`) or a mapping from column name to allowed values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from ledger_metrics.functions.parsing import is_amount, is_blank
from ledger_metrics.functions.periods import (
    Instant,
    as_utc,
    elapsed_units,
    add_hours,
    utc_date,
)
from ledger_metrics.functions.predicates import (
    has_type,
    coalesce_false,
    is_revenue,
    is_sale,
    is_subscription,
)
from ledger_metrics.operators.profiling import is_missing
from ledger_metrics.operators.versions import DuplicateIds
from ledger_metrics.schema import (
    CRITICAL_COLUMNS,
    DOCUMENTED_PROFILE,
    DOMAINS,
    EXPENSE_CATEGORIES,
    FREE_PLAN,
    LABEL_COLUMNS,
    LOADER_PROFILE,
    LOSS_TYPES,
    REQUIRED_LABELS,
    SchemaProfile,
)

Domains = DataFrame | Mapping[str, Sequence[str]]

MAX_LAG_HOURS = 24
MAX_INLINE_LABELS = 2_000

# Maps the flag for each data quality dimension to the rules it covers.
QUALITY_FLAGS = {
    "is_complete": ("completeness",),
    "is_valid": ("domain", "not_future"),
    "is_unique": ("unique",),
    "is_consistent": ("plan_required",),
    "is_timely": ("timeliness",),
    "is_accurate": ("non_zero", "sign"),
}

TRANSACTION_ID_PATTERN = r"\A(REV|EXP|RETRY)_[0-9A-F]{12}\z"
CUSTOMER_ID_PATTERN = r"\ACUST_[0-9]{6,11}\z"


def flag_unlisted_labels(
    transactions: DataFrame, domains: Domains, max_inline: int = MAX_INLINE_LABELS
) -> DataFrame:
    """Add the `_unlisted_<column>` flags read by `unlisted`. Supports streaming DataFrames.

    A `domains` DataFrame with more than `max_inline` rows is joined; otherwise the allowed values
    are inlined as literals.
    """
    if isinstance(domains, DataFrame):
        domain_rows = domains.select("column_name", "allowed_value").take(
            max_inline + 1
        )
        if len(domain_rows) > max_inline:
            return _flag_unlisted_with_join(transactions, domains)
        domains = {
            c: [value for name, value in domain_rows if name == c]
            for c in LABEL_COLUMNS
        }
    return transactions.withColumns(
        {
            f"_unlisted_{c}": col(c).isNotNull()
            & ~col(c).isin(list(domains.get(c, ())))
            for c in LABEL_COLUMNS
        }
    )


def _flag_unlisted_with_join(transactions: DataFrame, domains: DataFrame) -> DataFrame:
    for name in LABEL_COLUMNS:
        allowed_df = (
            domains.filter(col("column_name") == name)
            .select("allowed_value")
            .distinct()
        )
        label = col(name)
        allowed_value = col("allowed_value")
        transactions = (
            transactions.join(allowed_df, label == allowed_value, "left")
            .withColumn(f"_unlisted_{name}", label.isNotNull() & allowed_value.isNull())
            .drop("allowed_value")
        )
    return transactions


def unlisted(column: str) -> Column:
    """Check whether a label is non-null and outside its allowed values.

    Requires the columns added by `flag_unlisted_labels`. The result is never null.
    """
    return col(f"_unlisted_{column}")


def is_future(as_of: Instant) -> Column:
    """Check whether the transaction timestamp is after `as_of`."""
    return coalesce_false(col("timestamp") > as_utc(as_of))


def is_late(max_lag_hours: float = MAX_LAG_HOURS) -> Column:
    """Check whether ingestion lag exceeds `max_lag_hours`. False if the load time is null."""
    return coalesce_false(col("created_at") > add_hours("timestamp", max_lag_hours))


def _has_wrong_sign(
    is_negative: Column, is_positive: Column, is_expense: Column
) -> Column:
    return (is_negative & is_sale()) | (
        is_positive & (has_type(*LOSS_TYPES) | is_expense)
    )


def _lacks_valid_plan() -> Column:
    return is_subscription() & (
        col("subscription_plan").isNull() | unlisted("subscription_plan")
    )


@dataclass(frozen=True)
class QualityRule:
    """A quality rule for one column: `applies` marks rows in scope, `broken` marks violations."""

    name: str
    column: str
    broken: Column
    applies: Column


def row_rules(
    as_of: Instant, max_lag_hours: float = MAX_LAG_HOURS
) -> list[QualityRule]:
    """Build the row-level rules to evaluate on the output of `flag_unlisted_labels`."""
    all_rows, amount = lit(True), col("amount")
    is_expense = ~unlisted("category") & ~is_revenue()
    return [
        *(
            QualityRule("completeness", c, col(c).isNull(), all_rows)
            for c in DOCUMENTED_PROFILE.required
        ),
        *(
            QualityRule("domain", c, unlisted(c), col(c).isNotNull())
            for c in LABEL_COLUMNS
        ),
        QualityRule("non_zero", "amount", amount == 0, all_rows),
        QualityRule(
            "sign",
            "amount",
            _has_wrong_sign(amount < 0, amount > 0, is_expense),
            all_rows,
        ),
        QualityRule(
            "plan_required", "subscription_plan", _lacks_valid_plan(), is_subscription()
        ),
        QualityRule("not_future", "timestamp", is_future(as_of), all_rows),
        QualityRule(
            "timeliness",
            "created_at",
            is_late(max_lag_hours),
            col("created_at").isNotNull(),
        ),
    ]


def _rule_columns(rule_name: str, column: str) -> tuple[Column, Column]:
    return lit(rule_name).alias("rule"), lit(column).alias("column_name")


def quality_report(
    transactions: DataFrame,
    as_of: Instant,
    domains: Domains = DOMAINS,
    max_lag_hours: float = MAX_LAG_HOURS,
) -> DataFrame:
    """Count checked rows and violations per rule. All rules except uniqueness share one scan."""

    def build_report_columns(
        rule_name: str, column: str, checked_rows: Column, violations: Column
    ) -> list[Column]:
        counts = checked_rows.alias("checked_rows"), violations.alias("violations")
        return [*_rule_columns(rule_name, column), *counts]

    rule_summaries = [
        struct(
            *build_report_columns(
                rule.name, rule.column, count_if(rule.applies), count_if(rule.broken)
            )
        )
        for rule in row_rules(as_of, max_lag_hours)
    ]
    duplicate_count = count("transaction_id") - count_distinct("transaction_id")
    return (
        flag_unlisted_labels(transactions, domains)
        .agg(array(*rule_summaries).alias("lines"))
        .select(inline("lines"))
        .unionByName(
            transactions.agg(
                *build_report_columns(
                    "unique", "transaction_id", count("*"), duplicate_count
                )
            )
        )
    )


def rule_violations(
    transactions: DataFrame,
    as_of: Instant,
    domains: Domains = DOMAINS,
    max_lag_hours: float = MAX_LAG_HOURS,
) -> DataFrame:
    """Return the violations counted by `quality_report`, one row per transaction and failed rule.

    For duplicate IDs, every row except the latest version violates the uniqueness rule.
    """
    _, duplicates = DuplicateIds(
        transactions.select(*CRITICAL_COLUMNS, "updated_at")
    ).split()
    rules = row_rules(as_of, max_lag_hours)
    rule_metadata = array(
        *(struct(*_rule_columns(rule.name, rule.column)) for rule in rules)
    )
    violation_flags = [rule.broken for rule in rules]
    return (
        flag_unlisted_labels(transactions, domains)
        .filter(reduce(or_, violation_flags))
        .select(
            *CRITICAL_COLUMNS,
            posexplode(array(*violation_flags)).alias("index", "broken"),
        )
        .filter("broken")
        .withColumn("name", get(rule_metadata, "index"))
        .select(*CRITICAL_COLUMNS, "name.*")
        .unionByName(
            duplicates.select(
                *CRITICAL_COLUMNS, *_rule_columns("unique", "transaction_id")
            )
        )
    )


def with_quality_scores(
    transactions: DataFrame,
    as_of: Instant,
    domains: Domains = DOMAINS,
    max_lag_hours: float = MAX_LAG_HOURS,
) -> DataFrame:
    """Add the non-null `QUALITY_FLAGS` columns and `quality_score`, the fraction that are true.

    A row is unique only if no other row shares its ID, including exact duplicates.
    """
    rules = row_rules(as_of, max_lag_hours)
    flag_columns = {
        flag: ~coalesce_false(
            reduce(or_, (rule.broken for rule in rules if rule.name in rule_names))
        )
        for flag, rule_names in QUALITY_FLAGS.items()
        if flag != "is_unique"
    }
    score = reduce(add, (col(flag).cast("int") for flag in QUALITY_FLAGS)) / len(
        QUALITY_FLAGS
    )
    return (
        flag_unlisted_labels(DuplicateIds(transactions).marked(), domains)
        .withColumns(flag_columns)
        .select(*transactions.columns, *QUALITY_FLAGS, score.alias("quality_score"))
    )


def daily_quality(
    transactions: DataFrame,
    domains: Domains = DOMAINS,
    max_lag_hours: float = MAX_LAG_HOURS,
) -> DataFrame:
    """Count incomplete, invalid, late and clean rows per load date. Supports streaming input."""
    incomplete = reduce(or_, (col(name).isNull() for name in REQUIRED_LABELS))
    invalid = reduce(or_, map(unlisted, LABEL_COLUMNS))
    late = is_late(max_lag_hours)
    return (
        flag_unlisted_labels(transactions, domains)
        .groupBy(utc_date("created_at").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(incomplete).alias("incomplete_rows"),
            count_if(invalid).alias("invalid_rows"),
            count_if(late).alias("late_rows"),
            count_if(~(incomplete | invalid | late)).alias("clean_rows"),
        )
        .withColumn("quality_score", col("clean_rows") / col("row_count"))
    )


def check_completeness(
    df: DataFrame, profile: SchemaProfile = DOCUMENTED_PROFILE, key: str = "row_id"
) -> DataFrame:
    """Return one row per missing required field, flagging those the loader would reject."""
    null_checks = {name: is_missing(df, name) for name in profile.required}
    missing_columns = array_compact(
        array(*(when(condition, name) for name, condition in null_checks.items()))
    )
    return (
        df.filter(reduce(or_, null_checks.values()))
        .select(key, missing_columns.alias("gaps"))
        .withColumn("column_name", explode("gaps"))
        .select(
            key,
            "column_name",
            col("column_name").isin(*LOADER_PROFILE.required).alias("blocks_load"),
            size("gaps").alias("missing_fields"),
        )
    )


def check_domains(transactions: DataFrame, domains: Domains = DOMAINS) -> DataFrame:
    """Report row count, customer count and time range for each label value not in `domains`."""
    label_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("value"),
            unlisted(name).alias("unlisted"),
        )
        for name in LABEL_COLUMNS
    ]
    return (
        flag_unlisted_labels(transactions, domains)
        .filter(reduce(or_, map(unlisted, LABEL_COLUMNS)))
        .select("customer_id", "timestamp", inline(array(*label_structs)))
        .filter("unlisted")
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def check_unique_ids(transactions: DataFrame) -> DataFrame:
    """Report duplicate IDs. One version means exact duplicates; more mean conflicting rows."""
    return (
        DuplicateIds(transactions)
        .versions()
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - 1).alias("surplus_rows"),
            count("*").alias("versions"),
        )
    )


def check_id_formats(transactions: DataFrame) -> DataFrame:
    """Return rows with a malformed ID, or a REV_ or EXP_ prefix that contradicts their category."""
    transaction_id = col("transaction_id")
    flags = {
        "bad_transaction_id": ~coalesce_false(
            transaction_id.rlike(TRANSACTION_ID_PATTERN)
        ),
        "bad_customer_id": ~coalesce_false(
            col("customer_id").rlike(CUSTOMER_ID_PATTERN)
        ),
        "prefix_mismatch": coalesce_false(
            (transaction_id.startswith("REV_") & ~is_revenue())
            | (transaction_id.startswith("EXP_") & is_revenue())
        ),
    }
    return (
        transactions.filter(reduce(or_, flags.values()))
        .select("transaction_id", "customer_id", "category")
        .withColumns(flags)
    )


def check_amounts(raw_df: DataFrame, key: str = "row_id") -> DataFrame:
    """Return one row per raw amount and failed rule. Zero amounts on the Free plan are `exempt`.

    Amounts are validated as strings because rounding in a numeric cast would hide violations.
    """
    amount_str = col("amount").cast("string")
    is_non_zero = amount_str.rlike("[1-9]")
    is_negative = amount_str.startswith("-")
    is_expense = col("category").isin(*EXPENSE_CATEGORIES)
    value_violations = array(
        when(~is_non_zero, "zero"),
        when(amount_str.rlike(r"\.[0-9]{2}0*+[1-9]"), "excess_decimals"),
        when(
            _has_wrong_sign(is_negative, ~is_negative, is_expense) & is_non_zero,
            "wrong_sign",
        ),
    )
    violations = when(is_amount(amount_str), value_violations).otherwise(
        lit(["unreadable"])
    )
    is_exempt = coalesce_false(
        (col("rule") == "zero") & (col("subscription_plan") == FREE_PLAN)
    )
    return (
        raw_df.filter(~is_blank(amount_str))
        .withColumn("rule", explode(violations))
        .filter(col("rule").isNotNull())
        .select(key, "rule", "amount", is_exempt.alias("exempt"))
    )


def check_plan_consistency(
    transactions: DataFrame, domains: Domains = DOMAINS
) -> DataFrame:
    """Subscription charges whose plan is missing or not in the dictionary."""
    problem = when(col("subscription_plan").isNull(), "missing_plan").otherwise(
        "unknown_plan"
    )
    return (
        flag_unlisted_labels(transactions, domains)
        .filter(_lacks_valid_plan())
        .select(*CRITICAL_COLUMNS, "subscription_plan", problem.alias("problem"))
    )


def check_timestamps(
    transactions: DataFrame, as_of: Instant, max_lag_hours: float = MAX_LAG_HOURS
) -> DataFrame:
    """Return transactions dated after `as_of` or loaded late, with ingestion lag in seconds."""
    return transactions.select(
        "transaction_id",
        "timestamp",
        "created_at",
        is_future(as_of).alias("is_future"),
        is_late(max_lag_hours).alias("is_late"),
        elapsed_units("created_at", "timestamp").alias("lag_seconds"),
    ).filter(col("is_future") | col("is_late"))
