"""Job entry points for the corpus operators. Each takes a SparkSession and a data directory.

Each job covers every row of its input table and returns a digest in place of large outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from ledger_metrics.llm.exact_dedup import group_exact_duplicates, normalize_text
from ledger_metrics.llm.fingerprints import with_fingerprints
from ledger_metrics.llm.license_templates import LICENSE_NAMES
from ledger_metrics.llm.licenses import build_license_index, with_license_matches
from ledger_metrics.llm.main_text import fit_content_model, with_main_text
from ledger_metrics.llm.minhash import MinHashScheme
from ledger_metrics.llm.mixing import Mixture, with_mixing_decisions
from ledger_metrics.llm.near_dedup import group_near_duplicates
from ledger_metrics.llm.packing import pack
from ledger_metrics.llm.pii import with_personal_data
from ledger_metrics.llm.pii_labelers import RULE_KINDS
from ledger_metrics.llm.quality import (
    QualityModel,
    fit_quality_model,
    with_quality_scores,
)
from ledger_metrics.llm.rows import read_table, row_key
from ledger_metrics.llm.tokenizing import Vocabulary
from ledger_metrics.llm.url_filters import with_url_verdicts
from ledger_metrics.scaling.scratch import materialize
from ledger_metrics.scaling.skew import look_up

MIN_QUALITY = 0.7
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document.

    The `base` columns, `first_word` and `last_word` cover only the plain MIT, Apache and GPL
    license names. `labels` covers all templates, and `score` is the best match score, or 0.
    """
    docs = read_table(spark, data_dir, "documents")
    base_names = [template.name for template in LICENSE_NAMES]
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match["template"].isin(base_names))

    def format_labels(match_array: Column) -> Column:
        return array_join(array_sort(array_distinct(match_array["label"])), ",")

    return with_license_matches(docs, build_license_index(docs)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the HTML in `pages` with its main text, using a model fit on `labelled_pages`."""
    model = fit_content_model(read_table(spark, data_dir, "labelled_pages"))
    return with_main_text(read_table(spark, data_dir, "pages"), model).drop("html")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row of `captures` was blocked by `url_lists` at fetch time."""
    captures, entries = (
        read_table(spark, data_dir, name) for name in ("captures", "url_lists")
    )
    return with_url_verdicts(captures, entries)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint."""
    docs = read_table(spark, data_dir, "documents")
    return with_fingerprints(docs).select("doc_id", "fingerprint")


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_share: float = Mixture.keep_share,
    exponent: float = Mixture.exponent,
    seed: int = Mixture.seed,
) -> DataFrame:
    """Sample a fraction of the tokens, flattening the source, language and topic distributions.

    Returns every document with its sampling probability and a `selected` flag.
    """
    mixture = Mixture(keep_share=keep_share, exponent=exponent, seed=seed)
    return with_mixing_decisions(
        read_table(spark, data_dir, "documents"), mixture
    ).select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected")


def pack_sequences(
    spark: SparkSession, data_dir: str, *, with_ids: bool = False
) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each chunk with a token ID checksum."""
    chunks = pack_with_checksums(read_table(spark, data_dir, "documents"))
    return chunks if with_ids else chunks.drop("ids")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, formatted as `kind:start:end`.

    The counts and `base_sha256` cover well-formed email addresses, IP addresses, card numbers and
    phone numbers. `spans` also includes the spans accepted by the classifier.
    """
    spans = col("spans")
    rule_spans = F.filter(spans, lambda span: span["by_rule"])

    def format_spans(span_array: Column) -> Column:
        texts = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(texts, ",")

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_rule_spans(kind.name).alias(f"n_{kind.name}") for kind in RULE_KINDS),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and whether its label was `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    return with_quality_scores(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalized text."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(normalize_text(), 256).alias("text_sha256")
    digests = materialize(docs.select(row_key().alias("row_key"), digest).distinct())
    return look_up(group_exact_duplicates(docs), digests, "row_key").drop("row_key")


def find_near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, min_percent: int = 85
) -> DataFrame:
    """Cluster documents whose word shingles have a Jaccard similarity of at least `min_percent`."""
    scheme = MinHashScheme(shingle_words, min_percent)
    return group_near_duplicates(read_table(spark, data_dir, "documents"), scheme).drop(
        "row_key"
    )


JOBS = (
    extract_pages,
    filter_urls,
    scan_licenses,
    find_personal_data,
    score_quality,
    fingerprint_documents,
    find_exact_duplicates,
    find_near_duplicates,
    mix_sources,
    pack_sequences,
)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the `labels` table, holding out a quarter for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Run `pack` with the standard vocabulary and add the CRC-32 of each chunk's token IDs."""
    chunks = pack(docs, Vocabulary.load(VOCABULARY_FILE, END_OF_DOCUMENT))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
