"""Extracts for regional teams, with pseudonymized customer IDs."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha1,
    sha2,
    unhex,
    when,
)

from ledger_metrics.errors import check_control_total
from ledger_metrics.functions.money import total
from ledger_metrics.operators.quality import Domains, flag_unlisted_labels, unlisted
from ledger_metrics.schema import DOMAINS, LABEL_COLUMNS
from ledger_metrics.session import session_options
from ledger_metrics.sources.warehouse import TIMESTAMP_ENCODING, Warehouse

REGIONAL_EXTRACTS = "regional_extracts"

# Extract columns and their data classifications.
CLASSIFICATIONS = {
    "extract_region": "internal",
    "transaction_id": "confidential",
    "timestamp": "internal",
    "customer_token": "pseudonymous",
    "amount": "confidential",
    **dict.fromkeys(LABEL_COLUMNS, "internal"),
}

_SHA256_BLOCK_BYTES = 64


def pseudonymize(identifier: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of an identifier."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK_BYTES, b"\0"))
        return sha2(concat(lit(padded_key), message), 256)

    return hash_with_key(0x5C, unhex(hash_with_key(0x36, identifier.cast("binary"))))


def publish_regional_extracts(
    transactions: DataFrame,
    warehouse: Warehouse,
    secret: str,
    domains: Domains = DOMAINS,
) -> DataFrame:
    """Overwrite and read back the extracts: one partition per valid region, plus one for the rest.

    The key derived from `secret` is part of the query plan, so the job's event logs must be
    protected like the secret itself.
    """
    spark = transactions.sparkSession
    region = col("extract_region")
    # Hash region names that might be invalid or collide as directory names on some file systems.
    dir_name = when(region.rlike(r"\A[A-Z0-9]{1,32}\z"), region).otherwise(sha1(region))
    classified_cols = (
        col(name).alias(name, metadata={"classification": classification})
        for name, classification in CLASSIFICATIONS.items()
    )
    extracts = (
        flag_unlisted_labels(transactions, domains)
        .withColumn("extract_region", when(~unlisted("region"), col("region")))
        .withColumn("customer_token", pseudonymize(col("customer_id"), secret))
        .select(
            *classified_cols,
            coalesce(dir_name, lit("unassigned-rows")).alias("extract"),
        )
    )

    def read(path: str) -> DataFrame:
        return spark.read.schema(extracts.schema).parquet(path).drop("extract")

    def write_and_validate(path: str) -> None:
        with session_options(spark, TIMESTAMP_ENCODING):
            extracts.write.parquet(path, partitionBy="extract")
        expected, actual = (
            df.agg(count("*"), total()).first() for df in (transactions, read(path))
        )
        for metric, *totals in zip(("rows", "amount"), expected, actual, strict=True):
            check_control_total(f"{metric} extracted", *totals)

    return read(warehouse.hand_over(REGIONAL_EXTRACTS, write_and_validate))
