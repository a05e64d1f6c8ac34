"""Corpus mixing to target shares by iterative proportional fitting (Deming and Stephan, 1940).

Token counts are aggregated by source, language and topic. Raking fits a factor for each source,
language and topic, so that sampling each document with probability equal to the product of its
factors meets the targets in all three dimensions. Documents are then sampled by hash.

Every value has its own target and factor, however rare it is. Small aggregates are raked on the
driver and large ones on the cluster, using the same algorithm. Small sets of factors are inlined in
the query plan; otherwise the probabilities are attached with a skew-aware join that spreads the
documents of a dominant source across tasks.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    from_json,
    greatest,
    least,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ledger_metrics.llm.rows import row_key
from ledger_metrics.llm.words import ALPHANUMERIC, Words
from ledger_metrics.llm.workers import map_text_batches, to_struct_array
from ledger_metrics.scaling.scratch import iterate_until, materialize, scratch_scope
from ledger_metrics.scaling.skew import look_up, estimate_hot_keys

TOPICS = 8

_MIN_TOPIC_WORD_BYTES = 6
_MAX_SWEEPS = 500
_TOLERANCE = 1e-9
# Clamp factors, since infeasible targets would drive them to zero or infinity.
_FACTOR_LIMIT = 1e9
# These two thresholds select the execution strategy and do not affect the result.
_CELLS_IN_MEMORY = 250_000
_VALUES_IN_PLAN = 500


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration: keep `keep_share` of the tokens, with target shares per dimension.

    `targets` maps a dimension to the weights of its values; omitted values are never sampled. A
    dimension without targets uses its current shares raised to `exponent`, which upweights rare
    values.
    """

    targets: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    keep_share: float = 0.5
    exponent: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.keep_share <= 1:
            raise ValueError("keep_share must be above 0 and at most 1")
        if any(
            weight < 0
            for weights in self.targets.values()
            for weight in weights.values()
        ):
            raise ValueError("target weights must not be negative")


@dataclass(frozen=True)
class Strata:
    """Column expressions for a document's token count and its value in each dimension."""

    tokens: Column
    dimensions: Mapping[str, Column]

    @classmethod
    def of(cls, docs: DataFrame) -> "Strata":
        """Build strata for documents that have `source` and `lang` but no topics or token counts.

        Tokens are words. The topic is a model-free proxy: longer words are hashed into TOPICS
        buckets, and each text gets its most frequent bucket, or null if it has no such words.
        """
        profile = map_text_batches(
            docs.sparkSession, _profile_texts, "tokens long, topic int"
        )
        dimensions = {
            "source": col("source"),
            "lang": col("lang"),
            "topic": profile["topic"],
        }
        return cls(profile["tokens"], dimensions)


def with_mixing_decisions(
    docs: DataFrame, mixture: Mixture = Mixture(), strata: Strata | None = None
) -> DataFrame:
    """Add the dimension columns, `n_tokens`, the sampling `probability` and a `selected` flag.

    Sampling is without replacement. A value with too few tokens for its target is kept in full, and
    the shortfall is redistributed to the other values of its dimension.

    Null is a distinct value in every dimension. Documents without tokens are never selected. The
    random draw depends only on the seed, id and text, so duplicate rows are selected together.
    Existing columns with the same names are replaced, and empty input gives empty output.
    """
    strata = strata or Strata.of(docs)
    random_col = _temp_column_name()
    extra_columns = {
        **strata.dimensions,
        "n_tokens": strata.tokens,
        random_col: _draw(mixture),
    }
    scored_df = _with_probability(docs, mixture, strata, "probability", extra_columns)
    return scored_df.withColumn("selected", col(random_col) < col("probability")).drop(
        random_col
    )


def sample_mixture(
    docs: DataFrame, mixture: Mixture = Mixture(), strata: Strata | None = None
) -> DataFrame:
    """Return the rows selected by `with_mixing_decisions`, with their original columns unchanged."""
    probability_col = _temp_column_name()
    scored_df = _with_probability(
        docs, mixture, strata or Strata.of(docs), probability_col, {}
    )
    return scored_df.filter(_draw(mixture) < col(probability_col)).drop(probability_col)


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    target_totals: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Fit per-dimension factors so that each level's expected token count matches `target_totals`.

    Cell `c` has `tokens[c]` tokens and belongs to level `levels[d][c]` of dimension `d`. Its
    sampling probability is the product of its factors, capped at 1.
    """
    factors = [(targets > 0).astype(float) for targets in target_totals]
    products = reduce(
        mul,
        (
            dim_factors[level]
            for dim_factors, level in zip(factors, levels, strict=True)
        ),
    )
    for _ in range(_MAX_SWEEPS):
        previous_probs = np.minimum(products, 1)
        for dim_factors, level, targets in zip(
            factors, levels, target_totals, strict=True
        ):
            expected_tokens = np.bincount(
                level, tokens * np.minimum(products, 1), len(targets)
            )
            adjusted = np.clip(
                dim_factors * _safe_divide(targets, expected_tokens),
                1 / _FACTOR_LIMIT,
                _FACTOR_LIMIT,
            )
            ratio = _safe_divide(adjusted, dim_factors)
            dim_factors *= ratio
            products = products * ratio[level]
        if np.allclose(
            previous_probs, np.minimum(products, 1), rtol=0, atol=_TOLERANCE
        ):
            break
    return factors


def allocate_budget(
    available: np.ndarray, weights: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, capping each level at its `available` amount."""
    is_capped = np.zeros(len(available), bool)
    while True:
        uncapped_weights = np.where(is_capped, 0.0, weights)
        remaining = budget - available[is_capped].sum()
        totals = np.where(
            is_capped,
            available,
            remaining * uncapped_weights / (uncapped_weights.sum() or 1),
        )
        if (totals <= available).all():
            return totals
        is_capped |= totals > available


def _with_probability(
    docs: DataFrame,
    mixture: Mixture,
    strata: Strata,
    output_col: str,
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    """Add `extra_columns` to the documents, and their sampling probability as `output_col`."""
    if unknown := mixture.targets.keys() - strata.dimensions.keys():
        raise ValueError(f"targets name unknown dimensions: {sorted(unknown)}")
    values = {
        name: make_valid_utf8(value.cast("string"))
        for name, value in strata.dimensions.items()
    }
    cell = struct(*(value.alias(name) for name, value in values.items()))
    with scratch_scope() as scope:
        token_counts = docs.select(cell.alias("cell"), strata.tokens.alias("tokens"))
        totals = token_counts.groupBy("cell").agg(
            F.sum("tokens").cast("double").alias("tokens")
        )
        totals = materialize(totals.filter("tokens > 0"))
        is_eligible = lit(True)
        for name, weights in mixture.targets.items():
            is_eligible &= _lookup_weight(col("cell")[name], weights) > 0
        n_cells, n_tokens = totals.agg(count_if(is_eligible), F.sum("tokens")).first()
        cells = totals.filter(is_eligible)
        budget = mixture.keep_share * (n_tokens or 0.0)
        if n_cells > _CELLS_IN_MEMORY:
            lookup_df = _rake_on_cluster(cells, mixture, budget)
        else:
            cell_probs, factors = _rake_in_memory(cells, mixture, budget)
            if all(
                len(dim_factors) <= _VALUES_IN_PLAN for dim_factors in factors.values()
            ):
                product = reduce(
                    mul,
                    (_lookup_weight(values[name], factors[name]) for name in values),
                )
                probability = when(
                    strata.tokens > 0, least(product, lit(1.0))
                ).otherwise(0.0)
                return docs.withColumns({**extra_columns, output_col: probability})
            lookup_df = docs.sparkSession.createDataFrame(cell_probs)
        join_key = _temp_column_name()
        probability_col = _temp_column_name()
        lookup_df = scope.keep(lookup_df.toDF(join_key, probability_col))

    keyed_df = docs.withColumns(
        {**extra_columns, join_key: when(strata.tokens > 0, cell)}
    )
    joined_df = look_up(keyed_df, lookup_df, join_key, "left")
    return joined_df.withColumn(output_col, coalesce(probability_col, lit(0.0))).drop(
        join_key, probability_col
    )


def _rake_in_memory(
    cells: DataFrame, mixture: Mixture, budget: float
) -> tuple[pa.Table, dict[str, dict[str | None, float]]]:
    """Rake on the driver; return the `probability` per `cell` and the factor per dimension value."""
    dim_names = cells.schema["cell"].dataType.names
    table = cells.toArrow().sort_by(
        [(pc.field("cell", name), "ascending") for name in dim_names]
    )
    keys = table["cell"].combine_chunks()
    tokens = table["tokens"].to_numpy()
    values, levels, target_totals = [], [], []
    for name in dim_names:
        encoded = keys.field(name).dictionary_encode(null_encoding="encode")
        values.append(encoded.dictionary.to_pylist())
        levels.append(np.asarray(encoded.indices, int))
        available = np.bincount(levels[-1], tokens)
        if name in mixture.targets:
            targets = _stringify_weight_keys(mixture.targets[name])
            weights = np.array([targets[value] for value in values[-1]])
        else:
            weights = available**mixture.exponent
        target_totals.append(
            allocate_budget(available, weights, min(budget, tokens.sum()))
        )
    factors = rake(tokens, levels, target_totals)
    products = reduce(
        mul,
        (
            dim_factors[level]
            for dim_factors, level in zip(factors, levels, strict=True)
        ),
    )
    factors_by_dim = {
        name: dict(zip(dim_values, dim_factors.tolist(), strict=True))
        for name, dim_values, dim_factors in zip(
            dim_names, values, factors, strict=True
        )
    }
    return (
        pa.table({"cell": keys, "probability": np.minimum(products, 1)}),
        factors_by_dim,
    )


def _rake_on_cluster(cells: DataFrame, mixture: Mixture, budget: float) -> DataFrame:
    """Compute the `probability` per `cell` with a distributed `rake`, for any number of cells."""
    dim_names = cells.schema["cell"].dataType.names
    # Wrap each level in a struct to make the join key null-safe.
    levels = {
        f"level{d}": struct(col("cell")[name].alias("value"))
        for d, name in enumerate(dim_names)
    }
    cells = initial_df = cells.withColumns(levels)
    hot_keys = {level: estimate_hot_keys(cells, level) for level in levels}
    for name, level in zip(dim_names, levels, strict=True):
        if name in mixture.targets:
            weight = _lookup_weight(col(level)["value"], mixture.targets[name])
        else:
            weight = col("available") ** mixture.exponent
        marginals_df = cells.groupBy(level).agg(F.sum("tokens").alias("available"))
        marginals_df = materialize(marginals_df.withColumn("weight", weight))
        targets_df = marginals_df.select(
            level,
            _allocate_budget_column(marginals_df, budget).alias(f"{level}_wanted"),
        )
        initial_df = look_up(initial_df, targets_df, level, hot=hot_keys[level])
    factors = {f"{level}_factor": lit(1.0) for level in levels}
    probability = least(reduce(mul, map(col, factors)), lit(1.0))

    def update_factors(df: DataFrame) -> DataFrame:
        df = df.withColumn("before", probability)
        for level, factor in zip(levels, factors, strict=True):
            expected_tokens = df.groupBy(level).agg(
                F.sum(col("tokens") * probability).alias("kept")
            )
            ratio = coalesce(try_divide(f"{level}_wanted", "kept"), lit(1.0))
            adjusted = greatest(col(factor) * ratio, lit(1 / _FACTOR_LIMIT))
            df = look_up(df, materialize(expected_tokens), level, hot=hot_keys[level])
            df = df.withColumn(factor, least(adjusted, lit(_FACTOR_LIMIT))).drop("kept")
        return df

    def has_converged(df: DataFrame) -> bool:
        return df.filter(F.abs(probability - col("before")) > _TOLERANCE).isEmpty()

    raked_df = iterate_until(
        materialize(initial_df.withColumns(factors)),
        update_factors,
        has_converged,
        _MAX_SWEEPS,
    )
    return raked_df.select("cell", probability.alias("probability"))


def _allocate_budget_column(marginals_df: DataFrame, budget: float) -> Column:
    """Compute `allocate_budget` for a DataFrame of levels with `available` and `weight` columns."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate > col("available")
        capped_tokens, uncapped_weight = marginals_df.agg(
            F.sum(when(is_capped, col("available")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if uncapped_weight:
            rate = max(rate, (budget - capped_tokens) / uncapped_weight)
        if marginals_df.filter(
            ~is_capped & (col("weight") * rate > col("available"))
        ).isEmpty():
            return least(col("weight") * rate, col("available"))


def _lookup_weight(value: Column, weights: Mapping[str | None, float]) -> Column:
    """Look up the weight of `value`, defaulting to 0."""
    weights = _stringify_weight_keys(weights)
    return _typed_literal([*weights.values(), 0.0], "array<double>")[
        _level_index(value, list(weights))
    ]


def _stringify_weight_keys(
    weights: Mapping[str | None, float],
) -> dict[str | None, float]:
    return {
        None if value is None else str(value): float(weight)
        for value, weight in weights.items()
    }


def _level_index(value: Column, known_values: list[str | None]) -> Column:
    """Return the index of `value` in `known_values`, or `len(known_values)` if it is absent."""
    index_by_value = {name: index for index, name in enumerate(known_values)}
    null_index = index_by_value.pop(None, len(known_values))
    index = try_element_at(_typed_literal(index_by_value, "map<string, int>"), value)
    return when(value.isNull(), null_index).otherwise(
        coalesce(index, lit(len(known_values)))
    )


def _temp_column_name() -> str:
    return f"_mixing_{uuid.uuid4().hex}"


def _draw(mixture: Mixture) -> Column:
    """Hash the seed and row key to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(mixture.seed), row_key()), 11) / 2**53


def _profile_texts(texts: pa.Array) -> pa.StructArray:
    words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
    is_topic_word = words.ends - words.starts >= _MIN_TOPIC_WORD_BYTES
    flat_indices = words.owners[is_topic_word] * TOPICS + (
        words.hashes()[is_topic_word] % TOPICS
    ).astype(np.int64)
    topic_counts = np.bincount(flat_indices, minlength=len(texts) * TOPICS).reshape(
        -1, TOPICS
    )
    return to_struct_array(
        tokens=words.counts,
        topic=pa.array(topic_counts.argmax(axis=1), mask=~topic_counts.any(axis=1)),
    )


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.divide(
        numerators, denominators, out=np.ones(len(numerators)), where=denominators > 0
    )
