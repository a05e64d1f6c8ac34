"""Main text extraction from web pages with a conditional random field (CRF) over the DOM tree.

Each node is labelled as content or boilerplate; an element is content if any descendant text is.
Unary potentials come from node features, and pairwise potentials link each node to its parent.
Sum-product belief propagation (an upward and a downward pass) gives the exact probability that each
text block is content. The same marginals give the gradient for training on labelled pages.

Trees from many pages are batched and processed level by level. Pages are never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from ledger_metrics.llm.dom import Page
from ledger_metrics.llm.dom_features import Variable, build_variables
from ledger_metrics.llm.logistic import sigmoid
from ledger_metrics.llm.words import counts_to_offsets
from ledger_metrics.llm.workers import (
    decode_texts,
    add_library_to_worker_path,
    map_text_batches,
)

MAX_TRAINING_PAGES = 1000

# An edge's child is either an element or a text block.
EDGE_KINDS = 2

_TREE_TYPE = pa.list_(
    pa.struct(
        {
            "parent": pa.int32(),
            "depth": pa.int32(),
            "edge": pa.int32(),
            "is_content": pa.bool_(),
            "features": pa.list_(pa.string()),
        }
    )
)
_TRAINING_STEPS = 120
_LEARNING_RATE = 0.3
_RIDGE = 0.1


class Forest:
    """A batch of page trees. Input parent indices are local to each tree; roots have depth 0."""

    def __init__(
        self, sizes: Sequence[int], parents: Sequence[int], depths: Sequence[int]
    ):
        sizes = np.asarray(sizes, int)
        depths = np.asarray(depths, int)
        self.parents = np.asarray(parents, int) + np.repeat(
            counts_to_offsets(sizes)[:-1], sizes
        )
        depth_order = np.argsort(depths, kind="stable")
        self._levels = np.split(depth_order, np.cumsum(np.bincount(depths))[:-1])[1:]

    def marginals(
        self, unary_scores: np.ndarray, couplings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(node is content) and P(node is content and parent is boilerplate) per node.

        A labelling scores `unary_scores[n]` for each content node, minus `couplings[n]` if its
        parent is boilerplate. Messages are log-odds.
        """
        upward_logits = unary_scores.astype(float)
        for level in reversed(self._levels):
            belief = upward_logits[level]
            message = np.logaddexp(0, belief) - np.logaddexp(
                0, belief - couplings[level]
            )
            np.add.at(upward_logits, self.parents[level], message)
        content_probs = sigmoid(upward_logits)
        mismatch_probs = np.zeros(len(upward_logits))
        for level in self._levels:
            parent_probs = content_probs[self.parents[level]]
            mismatch_probs[level] = (1 - parent_probs) * sigmoid(
                upward_logits[level] - couplings[level]
            )
            content_probs[level] = (
                parent_probs * content_probs[level] + mismatch_probs[level]
            )
        return content_probs, mismatch_probs


@dataclass(frozen=True)
class ContentModel:
    """CRF parameters: one weight per node feature and one coupling per edge type."""

    weights: dict[str, float]
    couplings: tuple[float, ...]

    def content_probabilities(self, trees: Sequence[list[Variable]]) -> np.ndarray:
        """Return the marginal content probability of every node in `trees`, in input order."""
        nodes = [node for tree in trees for node in tree]
        parents = [node.parent for node in nodes]
        depths = [node.depth for node in nodes]
        unary_scores = [
            sum(map(self.weights.get, node.features, repeat(0.0))) for node in nodes
        ]
        couplings = [self.couplings[bool(node.text)] for node in nodes]
        forest = Forest(list(map(len, trees)), parents, depths)
        return forest.marginals(np.array(unary_scores), np.array(couplings))[0]

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        trees = [build_variables(Page.parse(html)) for html in decode_texts(htmls)]
        is_content = iter(self.content_probabilities(trees) >= 0.5)
        blocks = ([node.text for node in tree if next(is_content)] for tree in trees)
        return pa.array(
            ["\n".join(filter(None, texts)) for texts in blocks], pa.string()
        )


def fit_content_model(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Fit the CRF on pages with `html` and `main_text` (one text block per line) columns.

    Maximises the likelihood of at most `max_pages` pages, sampled by hash. Pages with a null in
    either column are skipped. Raises ValueError if no pages remain.
    """
    add_library_to_worker_path(labelled_df.sparkSession)
    build_trees_udf = arrow_udf(_build_labelled_trees, from_arrow_type(_TREE_TYPE))
    trees = (
        labelled_df.dropna(subset=["html", "main_text"])
        .select(xxhash64("html", "main_text").alias("draw"), "html", "main_text")
        .orderBy("draw")
        .limit(max_pages)
        .select(build_trees_udf("html", "main_text"))
        .toArrow()[0]
        .combine_chunks()
    )
    if not len(trees):
        raise ValueError("there are no labelled pages to learn from")
    *scalar_columns, features = trees.flatten().flatten()
    parents, depths, edge_types, is_content = (
        np.asarray(column) for column in scalar_columns
    )
    forest = Forest(trees.value_lengths(), parents, depths)
    encoded_features = features.flatten().dictionary_encode()
    node_ids = np.asarray(pc.list_parent_indices(features))
    feature_ids = np.asarray(encoded_features.indices, int)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        couplings, weights = np.split(parameters, [EDGE_KINDS])
        content_probs, mismatch_probs = forest.marginals(
            np.bincount(node_ids, weights[feature_ids]), couplings[edge_types]
        )
        # Labels never place content under boilerplate, so the expected count is the full residual.
        edge_gradient = np.bincount(edge_types, mismatch_probs, EDGE_KINDS)
        feature_gradient = np.bincount(
            feature_ids, (is_content - content_probs)[node_ids]
        )
        return np.concatenate([edge_gradient, feature_gradient]) - _RIDGE * parameters

    fitted_params = _maximize_with_adam(
        compute_gradient, EDGE_KINDS + len(encoded_features.dictionary)
    ).tolist()
    weights = dict(
        zip(
            encoded_features.dictionary.to_pylist(),
            fitted_params[EDGE_KINDS:],
            strict=True,
        )
    )
    return ContentModel(weights, tuple(fitted_params[:EDGE_KINDS]))


def with_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Extract the main text of each page's full `html` into `text`, replacing any existing column.

    Blocks with a content probability of at least 0.5 are joined with newlines in page order.
    Character references are decoded and whitespace within a block is collapsed to one space. A line
    break ends a block. Scripts, styles and hidden elements are always excluded.

    Null or empty HTML yields an empty string, and malformed markup is parsed on a best-effort
    basis. Pages are processed independently, so duplicate rows are preserved and empty input gives
    empty output. No other column is read.
    """
    text = map_text_batches(pages.sparkSession, model.main_texts, "string", text="html")
    return pages.withColumn("text", text)


def _build_labelled_trees(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
    trees = []
    for html, main_text in zip(
        decode_texts(htmls), decode_texts(main_texts), strict=True
    ):
        content_blocks = {" ".join(line.split()) for line in main_text.split("\n")} - {
            ""
        }
        nodes = [
            {
                **node._asdict(),
                "edge": int(bool(node.text)),
                "is_content": node.text in content_blocks,
            }
            for node in build_variables(Page.parse(html))
        ]
        for node in reversed(nodes):
            nodes[node["parent"]]["is_content"] |= node["is_content"]
        trees.append(nodes)
    return pa.array(trees, _TREE_TYPE)


def _maximize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_params: int
) -> np.ndarray:
    """Maximise a concave function with Adam (Kingma and Ba, 2015), starting from zero."""
    parameters, first_moment, second_moment = np.zeros((3, n_params))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(parameters)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE * (1 - (step - 1) / _TRAINING_STEPS) / np.sqrt(1 - 0.9**step)
        )
        parameters += step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters
