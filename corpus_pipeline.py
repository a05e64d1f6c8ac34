"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <directory with documents and labels> <output directory>

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
except the last only filters rows and preserves all input columns, regardless of their names.
Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledger_metrics.llm.exact_dedup import drop_exact_duplicates
from ledger_metrics.llm.jobs import (
    MIN_QUALITY,
    pack_with_checksums,
    train_quality_model,
)
from ledger_metrics.llm.mixing import sample_mixture
from ledger_metrics.llm.near_dedup import drop_near_duplicates
from ledger_metrics.llm.quality import filter_by_quality_score
from ledger_metrics.llm.rows import read_table
from ledger_metrics.scaling.scratch import scratch_scope
from ledger_metrics.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus labels and drop documents with a low score or no words."""
    return filter_by_quality_score(docs, train_quality_model(docs, sf_dir), MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping one row with the lowest id per group.

    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per cluster.

    Documents match when their five-word shingles are at least 80% similar. Documents with null
    text or no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    A null source or language forms its own group. Documents with no words are never sampled, and
    duplicate rows are kept or dropped together.
    """
    return sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids as chunks of 4,096-token sequences, treating null text as empty."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        # Release each stage's input as soon as its output is materialized.
        with scratch_scope() as scope:
            return scope.keep(stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
