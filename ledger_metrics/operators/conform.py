"""Parsing and validation of raw string records against the ledger schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, StructField, TimestampType

from ledger_metrics.functions.parsing import is_blank, parse_amount, parse_timestamp
from ledger_metrics.functions.periods import Instant, as_utc, fiscal_period
from ledger_metrics.functions.predicates import coalesce_false, is_subscription
from ledger_metrics.schema import (
    AUDIT_COLUMNS,
    EXTENDED_PROFILE,
    LOADER_PROFILE,
    MONEY,
    SchemaProfile,
)

_PARSERS = {
    TimestampType(): parse_timestamp,
    MONEY: parse_amount,
    BooleanType(): lambda text: text.try_cast("boolean"),
}


def _raw_field(raw: DataFrame, field: StructField) -> Column:
    """Return the raw column for `field`, or null if the input lacks it."""
    return col(field.name) if field.name in raw.columns else lit(None).cast("string")


def _typed_field(validated: DataFrame, field: StructField) -> Column:
    has_parser = field.dataType in _PARSERS
    return col("parsed")[field.name] if has_parser else _raw_field(validated, field)


def validate(raw: DataFrame, profile: SchemaProfile = LOADER_PROFILE) -> DataFrame:
    """Add the `parsed` struct used by `to_typed`, and `reject_reason` (null for valid rows).

    The reason is the name of the first column that fails to parse, or is required and missing.
    """
    parsed = [
        _PARSERS[field.dataType](_raw_field(raw, field)).alias(field.name)
        for field in profile.schema
        if field.dataType in _PARSERS
    ]
    reasons = []
    for field in profile.schema:
        missing = is_blank(_raw_field(raw, field))
        unparseable = _typed_field(raw, field).isNull()
        if field.name in profile.required:
            reasons.append(when(missing | unparseable, field.name))
        elif field.dataType in _PARSERS:
            reasons.append(when(~missing & unparseable, field.name))
    # Parse inside explode() so the optimizer cannot inline the parsing into downstream filters.
    with_parsed = raw.withColumn("parsed", explode(array(struct(*parsed))))
    return with_parsed.withColumn("reject_reason", coalesce(*reasons))


def to_typed(
    validated: DataFrame,
    profile: SchemaProfile = LOADER_PROFILE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select `keep`, then the profile's typed columns with metadata. Parse failures become null."""
    typed = [
        _typed_field(validated, c).alias(c.name, metadata=c.metadata)
        for c in profile.schema
    ]
    return validated.select(*keep, *typed)


def split_valid(
    validated: DataFrame,
    profile: SchemaProfile = LOADER_PROFILE,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split into typed valid rows and raw rejected rows with their `reject_reason`."""
    is_valid = col("reject_reason").isNull()
    rejected = validated.filter(~is_valid).drop("parsed")
    return to_typed(validated.filter(is_valid), profile, keep), rejected


def conform(raw: DataFrame, profile: SchemaProfile = LOADER_PROFILE) -> DataFrame:
    """Convert raw rows to the profile's schema, failing the query on the first invalid row."""
    reason = col("reject_reason")
    error = raise_error(concat(lit("missing or unreadable value in column "), reason))
    validated = validate(raw, profile).filter(
        when(reason.isNull(), True).otherwise(error)
    )
    return to_typed(validated, profile)


def with_reporting_columns(
    transactions: DataFrame,
    loaded_at: Instant | None = None,
    fiscal_start_month: int = 1,
) -> DataFrame:
    """Add the extended schema's recurring flag, fiscal period and audit timestamps.

    Missing audit timestamps default to `loaded_at`, if provided.
    """
    fallback = lit(None if loaded_at is None else as_utc(loaded_at)).cast(
        TimestampType()
    )
    audit_timestamps = {
        name: coalesce(name, fallback) if name in transactions.columns else fallback
        for name in AUDIT_COLUMNS
    }
    extended = transactions.withColumns(
        {
            "is_recurring": coalesce_false(is_subscription()),
            "fiscal_period": fiscal_period("timestamp", fiscal_start_month),
            **audit_timestamps,
        }
    )
    return extended.select(
        *(
            col(c.name).alias(c.name, metadata=c.metadata)
            for c in EXTENDED_PROFILE.schema
        )
    )
