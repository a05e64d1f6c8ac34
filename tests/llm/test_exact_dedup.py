import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from ledger_metrics.llm import exact_dedup, jobs
from ledger_metrics.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from ledger_metrics.session import session_options
from tests.building import collect_tuples
from tests.llm.corpora import create_documents_df, prose, read_rows, write_corpus

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def normalize_text(text: str | None) -> str:
    return re.sub("[ \t-\r]+", " ", text or "")


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[normalize_text(text)].append(doc_id)
    return sorted(
        (n, ids[0], len(ids), n == ids[0]) for ids in groups.values() for n in ids
    )


def test_small_blocks_distinguish_prefixes_and_permutations(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(9))) for _ in range(600)]
    texts += ["ab" * repeats for repeats in range(17)] * 2
    texts += [None, "a b", "a b", "a \t\v\f\r b", "A b", " a b", "a b "]
    result_df = group_exact_duplicates(create_documents_df(spark, texts), block_bytes=2)
    assert sorted(collect_tuples(result_df, *RESULT_COLUMNS)) == brute_force_dedup(
        texts
    )


def test_block_ids_stay_distinct_under_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_bucket", lambda *values: xxhash64(*values) * 0)
    texts = [prose(3, seed % 40) for seed in range(60)]
    result_df = group_exact_duplicates(
        create_documents_df(spark, texts), block_bytes=16
    )
    assert sorted(collect_tuples(result_df, *RESULT_COLUMNS)) == brute_force_dedup(
        texts
    )


def test_block_id_assignment_spreads_skewed_text_across_partitions(spark):
    texts = ["the same"] * 900 + [f"text {index}" for index in range(300)]
    docs = create_documents_df(spark, texts).repartition(2)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = (
            exact_dedup._assign_block_ids(docs, 64)
            .select("name", spark_partition_id())
            .collect()
        )
    assert len({block_id for block_id, _ in assignments}) == 301
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 300


def test_block_id_assignment_spreads_identical_rows_across_partitions(spark):
    range_df = spark.range(1600, numPartitions=16)
    docs = range_df.select(lit(7).alias("doc_id"), lit("the same").alias("text"))
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = (
            exact_dedup._assign_block_ids(docs, 64)
            .select("name", spark_partition_id())
            .collect()
        )
    assert (
        len(assignments) == 1600 and len({block_id for block_id, _ in assignments}) == 1
    )
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 800


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, without_broadcasts):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    digests = [
        hashlib.sha256(normalize_text(text).encode()).hexdigest() for text in texts
    ]
    expected = [(*row, digests[row[0]]) for row in brute_force_dedup(texts)]
    assert (
        sorted(collect_tuples(jobs.find_exact_duplicates(spark, sample_dir)))
        == expected
    )


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    result_df = jobs.find_exact_duplicates(
        spark, write_corpus(tmp_path, documents=odd_docs)
    )
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, None, -7, 8, 2**62)
    ]
    empty_text_rows = [(1, 1, 2, True), (2, 1, 2, False)]
    duplicate_rows = [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False)]
    assert Counter(collect_tuples(result_df, *RESULT_COLUMNS)) == Counter(
        unique_rows + empty_text_rows + duplicate_rows
    )


def test_drop_duplicates_preserves_schema_and_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs, block_bytes=2**19)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert Counter(collect_tuples(deduplicated_df, "doc_id")) == Counter(
        zip((1, 3, 4, 5, 5, None, -7, 8, 2**62))
    )


def test_handles_empty_input(no_docs):
    assert group_exact_duplicates(no_docs).isEmpty()
