"""Job input tables, each stored as a `<name>.parquet` file or directory in one data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledger_metrics.filesystem import Location
from ledger_metrics.schema import (
    CORE_COLUMNS,
    DOMAINS,
    LEDGER_COLUMNS,
    MONEY,
    typed_schema,
)
from ledger_metrics.session import shuffle_partitions
from ledger_metrics.sources.fact_table import get_fact_table, read_transactions
from ledger_metrics.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Micro-batch size per shuffle partition when streaming a backlog. Each batch commits separately.
BYTES_PER_TASK = 256 * 2**20

_STRING_TYPE = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "ledger": typed_schema(LEDGER_COLUMNS),
    "ledger_staging": _build_schema(
        row_id=LongType(),
        **dict.fromkeys(CORE_COLUMNS, _STRING_TYPE),
        received_at=TimestampType(),
    ),
    "export_lines": _build_schema(
        file_name=_STRING_TYPE, line_no=LongType(), line_text=_STRING_TYPE
    ),
    "ledger_updates": StructType(
        [*_build_schema(update_id=LongType()), *typed_schema(LEDGER_COLUMNS)]
    ),
    "processor_settlements": _build_schema(
        settlement_id=LongType(),
        transaction_id=_STRING_TYPE,
        settled_on=DateType(),
        gross_amount=MONEY,
        fee_amount=MONEY,
    ),
    "customer_acquisition_costs": _build_schema(
        customer_id=_STRING_TYPE,
        customer_type=_STRING_TYPE,
        customer_acquisition_cost=MONEY,
    ),
    "customer_lifetime_values": _build_schema(
        customer_id=_STRING_TYPE, customer_type=_STRING_TYPE, lifetime_value=MONEY
    ),
    "budget_lines": _build_schema(
        budget_line_id=LongType(),
        budget_date=DateType(),
        category=_STRING_TYPE,
        region=_STRING_TYPE,
        amount=MONEY,
    ),
    "field_domains": _build_schema(
        column_name=_STRING_TYPE, allowed_value=_STRING_TYPE
    ),
    "price_scenarios": _build_schema(
        scenario=_STRING_TYPE,
        subscription_plan=_STRING_TYPE,
        price_change_pct=DecimalType(5, 2),
        customer_loss_pct=DecimalType(5, 2),
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises an error if the table is missing."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions from `ledger.parquet`, falling back to the fact table in `data_dir`."""
    if Location(spark, f"{data_dir}/ledger.parquet").exists():
        return read_input(spark, data_dir, "ledger")
    table = get_fact_table(Warehouse(spark, data_dir))
    if not table.exists():
        raise FileNotFoundError(
            f"{data_dir} holds neither ledger.parquet nor a loaded fact table"
        )
    return read_transactions(table)


def read_domains(
    spark: SparkSession, data_dir: str
) -> DataFrame | dict[str, tuple[str, ...]]:
    """Read allowed label values from `field_domains`, falling back to the built-in defaults."""
    if Location(spark, f"{data_dir}/field_domains.parquet").exists():
        return read_input(spark, data_dir, "field_domains")
    log.info("%s has no field_domains, so the built-in labels apply", data_dir)
    return DOMAINS


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    # By default Spark skips files over a week older than the newest, which can drop copied files.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFileAge", "100000d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BYTES_PER_TASK * shuffle_partitions(spark)
        )
    location = Location(spark, f"{data_dir}/{name}.parquet")
    # A file stream watches a directory, so pass a single-file table as a glob in its directory.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if location.is_file() else location.path
    )
