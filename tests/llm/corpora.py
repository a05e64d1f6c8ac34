"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from ledger_metrics.scaling.scratch import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# The operators' output and intermediate column names, plus a dotted name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """block bucket cell copies count document draw entry fingerprint identity keep_id
kept key length matches n_words name node position probability quality range row_key salt score
selected spans start tokens topic a.b""".split()
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ro su ta ve wi zu än él".split()


def prose(words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng, tokens = random.Random(seed), []
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if not tokens or tokens[-1].endswith(".") else word
        tokens.append(word + rng.choices(["", ",", "."], [16, 1, 2])[0])
    return " ".join(tokens)


def junk(words: int, seed: int) -> str:
    """Generate low-quality text by applying one of four corruptions to `prose` output."""
    tokens = prose(words, seed).split()
    corrupted_texts = (
        " | ".join(tokens),
        " ".join(f"{word}###" for word in tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(word for word in tokens[:4] for _ in range(words // 4)),
    )
    return corrupted_texts[seed % len(corrupted_texts)]


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in `text`."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


# Covers nulls in every column, blank texts, a duplicate row, a duplicate ID and very long texts.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t ", "en", None, 4),
    (4, "one", None, "a", 3),
    (5, prose(60, 1), "en", "a", 1),
    (5, prose(60, 1), "en", "a", 1),
    (5, prose(60, 2), "de", "b", 1),
    (None, prose(60, 3), "en", "a", 1),
    (None, prose(60, 1), "en", "a", 1),
    (-7, "東京 🙂 naïve İ\x00 end", "ja", "b", 1),
    (8, prose(120_000, 4), "en", "a", 1),
    (2**62, "x" * 300_000, "en", "a", 1),
]


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        create_map(lit("extra"), lit(name)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    )
    return df.select("*", *extra_columns)


def write_corpus(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def compute_shingles(text: str | None, size: int) -> set[tuple]:
    """Return the set of word shingles in `text` (pure-Python reference implementation)."""
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)
