"""Extract markup, text and context features from DOM nodes for the content model.

Context features are relative to two landmarks: the headline and the content core (the element whose
own paragraphs have the most non-link text). Both are detected heuristically, and the model learns
how much weight to give them.
"""

from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

from ledger_metrics.llm.dom import CONTENT, TEXT, Node, Page

# Paragraph weights for scoring content core candidates, based on proximity to the headline and on
# content or boilerplate hints.
_HEADLINE_WEIGHTS = {"holds": 20, "after 1": 20, "after 2": 3}
_MARKED_CONTENT_WEIGHT = 10
_BOILERPLATE_WEIGHT = 0.001


class Variable(NamedTuple):
    """A node of the graphical model. `text` is empty except for text blocks."""

    parent: int
    depth: int
    text: str
    features: list[str]


def build_variables(page: Page) -> list[Variable]:
    """Build model variables for the root, text blocks and branching elements, in document order.

    Elements with no text, or with all their text in one child, are skipped and their markup hints
    propagate to descendants. This makes the features independent of wrapper nesting depth.
    """
    nodes = page.nodes
    headline = _find_headline(page)
    headline_relations = _get_landmark_relations(nodes, headline)
    core = _find_content_core(
        nodes, _get_boilerplate_kinds(nodes, exempt=headline), headline_relations
    )
    core_relations = _get_landmark_relations(nodes, core)
    memberships = _get_article_membership(nodes, core)
    # Exempt the core and its ancestors: an article wrapper may be a form or be named after an
    # adjacent sidebar.
    boilerplate_kinds = _get_boilerplate_kinds(nodes, exempt=core)

    wrappers = {
        node.parent for node in nodes[1:] if node.blocks == nodes[node.parent].blocks
    }
    total_non_link_chars = max(nodes[0].chars - nodes[0].link_chars, 1)
    variables = []
    var_indices = [0] * len(nodes)
    control_counts = [0] * len(nodes)
    for index, node in enumerate(nodes):
        parent = nodes[node.parent]
        parent_var_index = var_indices[node.parent]
        control_counts[index] = (
            control_counts[node.parent] if node.parent in wrappers else node.controls
        )
        if index and (index in wrappers or not node.blocks):
            var_indices[index] = parent_var_index
            continue
        node_type = "text" if node.tag == TEXT else "group"
        core_relation, headline_relation, hints = (
            core_relations[index],
            headline_relations[index],
            boilerplate_kinds[index],
        )
        features = [
            f"text in {parent.tag}" if node.tag == TEXT else f"tag {node.tag}",
            f"core {core_relation} {node_type}",
            f"headline {headline_relation} {node_type}",
            f"core {core_relation} headline {headline_relation}",
            f"core {core_relation} article {memberships[index]}",
            f"article {memberships[index]}",
            f"links {bisect((0.01, 0.2, 0.5, 0.8), node.link_chars / max(node.chars, 1))} {node_type}",
            f"length {bisect((1, 20, 80, 300), node.chars)} {node_type}",
            f"share {bisect((0.05, 0.2, 0.5), (node.chars - node.link_chars) / total_non_link_chars)} {node_type}",
            f"furniture {bool(hints)} {headline_relation == 'holds'}",
            *(f"hint {hint}" for hint in sorted(hints)),
        ]
        if core_relation != "holds":
            boilerplate_bucket = bisect((0.01, 0.3), node.stock_blocks / node.blocks)
            features += (
                f"controls {control_counts[index] > 0}",
                f"stock {boilerplate_bucket} {memberships[index]}",
            )
        var_indices[index] = len(variables)
        variables.append(
            Variable(
                parent_var_index,
                variables[parent_var_index].depth + 1 if index else 0,
                node.text,
                features,
            )
        )
    return variables


def _iter_self_and_ancestors(nodes: list[Node], index: int | None) -> Iterator[int]:
    """Yield the indices of a node and its ancestors, excluding the root."""
    while index:
        yield index
        index = nodes[index].parent


def _get_boilerplate_kinds(
    nodes: list[Node], exempt: int | None = None
) -> list[frozenset[str]]:
    """Return each node's boilerplate hints, including those inherited from its ancestors.

    Hints on `exempt` and its ancestors are ignored. A header inside a content element is treated as
    part of the article.
    """
    exempt_indices = set(_iter_self_and_ancestors(nodes, exempt))
    kinds, in_content = [frozenset()], [False]
    for index, node in enumerate(nodes[1:], start=1):
        ignored_hints = {CONTENT, "header"} if in_content[node.parent] else {CONTENT}
        use_hints = node.hints and index not in exempt_indices
        inherited = kinds[node.parent]
        kinds.append(
            inherited | (node.hints - ignored_hints) if use_hints else inherited
        )
        in_content.append(in_content[node.parent] or CONTENT in node.hints)
    return kinds


def _find_headline(page: Page) -> int | None:
    """Return the index of the text node most likely to be the article headline, or None."""
    boilerplate_kinds = _get_boilerplate_kinds(page.nodes)
    candidates = []
    for index, node in enumerate(page.nodes):
        tag = page.nodes[node.parent].tag
        if node.tag == TEXT and tag in ("h1", "h2"):
            in_title = node.text in page.title
            is_linked = node.link_chars > 0
            is_most_of_title = in_title and 2 * node.chars > len(page.title)
            if (
                is_most_of_title
                or tag == "h1"
                and boilerplate_kinds[index] <= {"form"}
                and not is_linked
            ):
                candidates.append(
                    (not in_title, len(boilerplate_kinds[index]), -node.chars, index)
                )
    return min(candidates)[-1] if candidates else None


def _find_content_core(
    nodes: list[Node],
    boilerplate_kinds: list[frozenset[str]],
    headline_relations: list[str],
) -> int:
    scores = [0.0] * len(nodes)
    containers = [0]
    in_content = [False]
    for index, node in enumerate(nodes[1:], start=1):
        is_container = node.blocks > 1 and node.tag != "p" or node.hints == {CONTENT}
        containers.append(index if is_container else containers[node.parent])
        in_content.append(in_content[node.parent] or CONTENT in node.hints)
        if node.tag == TEXT:
            weight = _HEADLINE_WEIGHTS.get(headline_relations[index], 1)
            if boilerplate_kinds[index]:
                weight *= _BOILERPLATE_WEIGHT ** len(boilerplate_kinds[index])
            elif in_content[index]:
                weight *= _MARKED_CONTENT_WEIGHT
            scores[containers[index]] += weight * (node.chars - node.link_chars)
    return scores.index(max(scores))


def _get_landmark_relations(nodes: list[Node], landmark: int | None) -> list[str]:
    """Label each node with its position relative to a landmark.

    The landmark and its ancestors get "holds". Other nodes get "before N" or "after N", where N is
    the number of branching levels from the landmark up to the lowest common ancestor, capped at 3.
    """
    if landmark is None:
        return ["none"] * len(nodes)
    heights = {landmark: 0}
    for index in _iter_self_and_ancestors(nodes, landmark):
        parent = nodes[index].parent
        heights[parent] = min(
            heights[index] + (nodes[parent].blocks > nodes[index].blocks), 3
        )
    relations = []
    for index, node in enumerate(nodes):
        if index in heights:
            relations.append("holds")
        elif node.parent in heights:
            relations.append(
                f"{'before' if index < landmark else 'after'} {heights[node.parent]}"
            )
        else:
            relations.append(relations[node.parent])
    return relations


def _get_article_membership(nodes: list[Node], core: int) -> list[str]:
    """Label each node by whether it is inside the article element or one with matching markup.

    The article element is the nearest element at or above the core with a content hint, falling
    back to the core itself. Elements with the same tag and non-empty `names` get the label "twin".
    """
    content_index = next(
        (i for i in _iter_self_and_ancestors(nodes, core) if CONTENT in nodes[i].hints),
        None,
    )
    article = nodes[content_index or core]
    memberships = ["outside" if content_index else "unmarked"]
    for index, node in enumerate(nodes[1:], start=1):
        if index == content_index:
            memberships.append("inside")
        elif node.names and node.names == article.names and node.tag == article.tag:
            memberships.append("twin")
        else:
            memberships.append(memberships[node.parent])
    return memberships
