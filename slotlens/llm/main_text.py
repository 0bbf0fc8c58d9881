"""Extract the main text of web pages by scoring DOM nodes with boosted trees and decoding the scores hierarchically."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.llm.boosting import BoostedTrees, fit_boosted_trees
from slotlens.llm.dom import (
    CUES,
    NODE_KINDS,
    PLAIN_SECTION_SIGNATURE,
    Nodes,
    parse_pages,
    hash_slug,
)
from slotlens.llm.words import split_batches_by_bytes, sanitize_utf8

_BATCH_BYTES = 1 << 20
# Phrases typical of the boilerplate around an article.
_BOILERPLATE_PATTERN = r"(?i)©|copyright|cookie|privacy|advertis|sponsored|subscribe|sign up|log in|related|comment|\breply"


def fit_main_text_model(
    pages: DataFrame,
    max_nodes: int = 150_000,
    n_trees: int = 250,
    depth: int = 6,
    learning_rate: float = 0.25,
    seed: int = 0,
) -> BoostedTrees:
    """Train a model of whether a node contains main text, given that its parent does.

    Training uses at most `max_nodes` nodes, sampled by hash. `pages` has `html` and `blocks`, the texts of its main
    blocks in the format returned by `extract_main_blocks`. Pages with null `blocks` are ignored, and null `html` is
    treated as empty. If there are no labelled pages, the model keeps all text.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES, "html"):
            nodes = parse_pages(batch["html"].to_pylist())
            page, features = _get_page_indices(nodes), _extract_features(nodes)
            is_main = _label_main_text_nodes(
                nodes, [set(blocks) for blocks in batch["blocks"].to_pylist()]
            )
            yield pa.record_batch(
                {
                    "page": batch["page"].take(page),
                    "node": np.arange(len(page)) - np.searchsorted(page, page),
                    "features": pa.array(
                        [row.tobytes() for row in features.T.copy()], pa.binary()
                    ),
                    "label": is_main,
                }
            ).filter(is_main[nodes.parent] | (nodes.kind == NODE_KINDS.index("page")))

    sample = (
        pages.filter(F.col("blocks").isNotNull())
        .select(
            sanitize_utf8("html").alias("html"),
            "blocks",
            F.xxhash64("html").alias("page"),
        )
        .mapInArrow(
            build_examples, "page long, node long, features binary, label boolean"
        )
        .orderBy(F.xxhash64("page", "node", F.lit(seed)))
        .limit(max_nodes)
        .toArrow()
    )
    if not len(sample):
        return BoostedTrees(
            np.zeros((1, 0), np.int64), np.zeros((1, 0)), np.full((1, 1), np.inf)
        )
    features = (
        np.frombuffer(b"".join(sample["features"].to_numpy()), np.float32)
        .reshape(len(sample), -1)
        .T.copy()
    )
    return fit_boosted_trees(
        features, sample["label"].to_numpy(), n_trees, depth, learning_rate, seed
    )


def extract_main_blocks(model: BoostedTrees, html: Column | str = "html") -> Column:
    """Return all main-text blocks of a page as an array of strings, in document order.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed. Scripts, styles,
    comments and form controls are always excluded. Malformed markup is parsed leniently, and plain text is a single
    block. A null or empty page, or one without main text, returns an empty array. Very long or deeply nested pages are
    not truncated, and a node with a probability of exactly 0.5 is dropped. Rows are processed independently, so
    duplicate rows get the same result, other columns are ignored, and an empty table stays empty.
    """

    @F.arrow_udf("array<string>")
    def extract(pages: pa.Array) -> pa.Array:
        page_blocks = []
        for batch in split_batches_by_bytes(
            [pa.record_batch({"html": pages})], _BATCH_BYTES, "html"
        ):
            nodes = parse_pages(batch["html"].to_pylist())
            offset = len(page_blocks)
            page_blocks.extend([] for _ in range(len(batch)))
            is_main = decode_hierarchy(
                nodes.parent,
                nodes.kind == NODE_KINDS.index("text"),
                model.log_odds(_extract_features(nodes)),
            )
            for page, _, text in _iter_text_blocks(nodes, is_main):
                page_blocks[offset + page].append(text)
        return pa.array(page_blocks, pa.list_(pa.string()))

    return extract(sanitize_utf8(html))


def decode_hierarchy(
    parent: np.ndarray, is_text: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return a mask of the nodes to keep, given each node's log-odds conditional on its parent containing main text.

    Parents must precede their children. A node's probability is the product along its path, so it never exceeds its
    parent's: a paragraph inside a dropped sidebar is dropped however high it scores. A page with main text must also
    have at least one main text node, so on a page likely to have main text, probabilities are normalized by that of
    its most probable text node.
    """
    log_probs = -np.logaddexp(0, -log_odds)
    ancestor = parent
    path_log_probs = np.where(parent == np.arange(len(parent)), 0, log_probs)
    while not np.array_equal(ancestor[ancestor], ancestor):
        path_log_probs = path_log_probs + path_log_probs[ancestor]
        ancestor = ancestor[ancestor]
    max_log_probs = np.full(len(parent), -np.inf)
    np.maximum.at(max_log_probs, ancestor[is_text], path_log_probs[is_text])
    return np.minimum(
        log_probs[ancestor], path_log_probs - max_log_probs[ancestor]
    ) > np.log(0.5)


def _get_page_indices(nodes: Nodes) -> np.ndarray:
    return np.cumsum(nodes.kind == NODE_KINDS.index("page")) - 1


def _iter_text_blocks(
    nodes: Nodes, mask: np.ndarray
) -> Iterator[tuple[int, list[int], str]]:
    """Yield the page index, text node indices and text of each block that has text nodes selected by `mask`."""
    text_nodes = np.flatnonzero(mask & (nodes.kind == NODE_KINDS.index("text")))
    locations = zip(
        _get_page_indices(nodes)[text_nodes].tolist(),
        nodes.block[text_nodes].tolist(),
        text_nodes.tolist(),
    )
    for (page, _), group in groupby(locations, key=lambda location: location[:2]):
        block_nodes = [node for _, _, node in group]
        yield page, block_nodes, " ".join(
            "".join(nodes.text[node] for node in block_nodes).split()
        )


def _label_main_text_nodes(nodes: Nodes, expected_blocks: list[set[str]]) -> np.ndarray:
    """Label nodes containing a block expected for their page, with or without its specially named inline elements."""
    is_main = np.zeros(len(nodes.kind), bool)
    for mask in (
        np.ones_like(is_main),
        nodes.kind[nodes.parent] != NODE_KINDS.index("inline"),
    ):
        for page, text_nodes, text in _iter_text_blocks(nodes, mask):
            is_main[text_nodes] |= text in expected_blocks[page]
    return _subtree_sums(nodes, is_main) > 0


def _subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def _find_nearest_flagged_ancestors(nodes: Nodes, flags: np.ndarray) -> np.ndarray:
    """Return each node's nearest flagged ancestor (including itself), falling back to its page root."""
    ancestors = np.where(flags, np.arange(len(flags)), nodes.parent)
    while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
        ancestors = next_ancestors
    return ancestors


def _classify_heading_ids(nodes: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: ids that match the node's leading heading, and ids that name a topic, not a page component.

    "side-effects" on a heading or a section is a topic. So is "discussion" when similar siblings also derive their ids
    from their headings, but "comments" never is.
    """
    n_nodes = len(nodes.kind)
    is_text = nodes.kind == NODE_KINDS.index("text")
    is_heading = np.isin(
        nodes.kind, [NODE_KINDS.index("headline"), NODE_KINDS.index("heading")]
    )
    in_heading = is_heading[_find_nearest_flagged_ancestors(nodes, is_heading)]
    text_nodes = np.append(np.flatnonzero(is_text), n_nodes)
    slugs = np.zeros(n_nodes + 1, np.int64)
    slugs[:-1][is_text & in_heading] = [
        hash_slug(nodes.text[node]) for node in np.flatnonzero(is_text & in_heading)
    ]
    first_text_node = text_nodes[np.searchsorted(text_nodes, np.arange(n_nodes))]
    matches_heading = (
        (nodes.slug > 0)
        & (nodes.slug == slugs[first_text_node])
        & (first_text_node < nodes.end)
    )

    article = _find_nearest_flagged_ancestors(
        nodes, nodes.kind == NODE_KINDS.index("article")
    )
    is_section = (nodes.signature == PLAIN_SECTION_SIGNATURE) & (
        nodes.kind[article] == NODE_KINDS.index("article")
    )
    _, sibling_group = np.unique(
        nodes.parent << 32 | nodes.signature, return_inverse=True
    )
    in_topic_group = matches_heading & (
        np.bincount(sibling_group, matches_heading & (nodes.id_cues == 0))[
            sibling_group
        ]
        > 0
    )
    is_topic_like = (nodes.id_is_wordy > 0) & (
        matches_heading | in_heading | is_section
    )
    return matches_heading, (nodes.id_may_be_topic > 0) & (
        is_topic_like | in_topic_group
    )


def _extract_features(nodes: Nodes) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    n_nodes, parent = len(nodes.kind), nodes.parent
    subtree_sum = partial(_subtree_sums, nodes)
    nearest_ancestor = partial(_find_nearest_flagged_ancestors, nodes)
    is_kind = {kind: nodes.kind == index for index, kind in enumerate(NODE_KINDS)}
    id_matches_heading, id_is_topic = _classify_heading_ids(nodes)
    cue_bits = nodes.cues | nodes.id_cues * ~id_is_topic
    has_cue = {name: cue_bits >> bit & 1 > 0 for bit, name in enumerate(CUES)}
    page = nearest_ancestor(is_kind["page"])

    def path_count(flags: np.ndarray) -> np.ndarray:
        return np.cumsum(flags - np.bincount(nodes.end, flags, n_nodes + 1)[:-1])

    def sibling_sum(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * ~is_kind["page"], n_nodes)[parent]

    def preceding_sum(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[page]

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    texts = pc.utf8_trim_whitespace(pa.array(nodes.text, pa.large_string()))
    node_chars = pc.utf8_length(texts).to_numpy()
    node_prose = np.maximum(node_chars - nodes.link_chars, 0)
    chars, prose, n_texts, n_headlines = map(
        subtree_sum, (node_chars, node_prose, is_kind["text"], is_kind["headline"])
    )
    prose_share = ratio(prose, prose[page])
    depth = path_count(np.ones(n_nodes))
    boilerplate_ratio = ratio(
        subtree_sum(
            pc.match_substring_regex(texts, _BOILERPLATE_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ),
        n_texts,
    )
    max_child_prose = np.zeros(n_nodes, prose.dtype)
    np.maximum.at(max_child_prose, parent, prose * ~is_kind["page"])
    _, sibling_group, group_sizes = np.unique(
        parent << 32 | nodes.signature, return_inverse=True, return_counts=True
    )

    # Page builders wrap everything in a "widget", even the headline. A "paywall" is paid content unless it has an offer.
    uses_page_builder = (
        ratio(
            subtree_sum(is_kind["headline"] & (path_count(has_cue["widget"]) > 0)),
            n_headlines,
        )[page]
        == 1
    )
    has_offer = (
        (subtree_sum(nodes.controls) > 0)
        | (boilerplate_ratio > 0.25)
        | (2 * prose < chars)
    )
    cue_conditions = {
        "story": False,
        "content": False,
        "widget": ~uses_page_builder,
        "paywall": has_offer & ~is_kind["paragraph"],
    }
    has_boilerplate_cue = np.any(
        [flags & cue_conditions.get(name, True) for name, flags in has_cue.items()],
        axis=0,
    )
    # Names like "has-sidebar" or "comments-open" also appear on elements that contain the article.
    contains_article = (n_headlines + subtree_sum(is_kind["main"]) > 0) | (
        n_texts == n_texts[page]
    )
    # On inline elements, only a few cues indicate boilerplate.
    is_inline_content = is_kind["inline"] & ~(
        has_cue["advert"] | has_cue["hidden"] | has_cue["notice"] | has_cue["menu"]
    )
    is_boilerplate = (
        has_boilerplate_cue
        & (has_cue["header"] | ~contains_article)
        & ~is_inline_content
    )
    is_clean = path_count(is_boilerplate) == 0
    clean_prose = subtree_sum(node_prose * is_clean)
    clean_share = ratio(clean_prose, clean_prose[page])
    group_share = np.bincount(sibling_group, clean_share)[sibling_group]
    is_container = (
        is_kind["division"]
        | is_kind["table"]
        | is_kind["article"]
        | is_kind["main"]
        | is_kind["landmark"]
    )
    has_headline = (
        np.bincount(parent, is_kind["headline"] & is_clean, n_nodes) > 0
    ) & (n_texts > 1)
    content_masks = [
        flags & is_clean
        for flags in (
            has_cue["story"],
            has_cue["content"],
            is_kind["article"],
            is_kind["main"],
            has_headline,
        )
    ]

    density_features = [
        chars,
        n_texts,
        prose_share,
        clean_share,
        n_headlines,
        boilerplate_ratio,
        ratio(chars, n_texts),
        ratio(chars, nodes.end - np.arange(n_nodes)),
        ratio(prose, chars),
        ratio(subtree_sum(is_kind["paragraph"]), n_texts),
        ratio(subtree_sum(is_kind["heading"]), n_texts),
        subtree_sum(nodes.controls),
    ]
    has_id_cue_only = has_boilerplate_cue & (nodes.cues == 0)
    markup_features = [
        *is_kind.values(),
        *has_cue.values(),
        has_boilerplate_cue,
        is_boilerplate,
        has_id_cue_only,
        is_inline_content,
        id_matches_heading,
    ]
    ancestor_features = [
        depth,
        *map(
            path_count,
            (
                has_boilerplate_cue,
                is_boilerplate,
                has_cue["comment"],
                has_cue["header"],
                is_kind["article"],
                is_kind["inset"],
            ),
        ),
        path_count(is_boilerplate & ~has_cue["header"] & ~has_cue["story"]),
        path_count(
            is_kind["division"]
            & (group_sizes[sibling_group] > 1)
            & (n_texts > 1)
            & (n_headlines == 0)
        ),
        *(
            values
            for flags in content_masks
            for values in (
                path_count(flags),
                subtree_sum(flags),
                subtree_sum(flags)[page],
            )
        ),
    ]
    for flags in (
        has_boilerplate_cue,
        has_cue["story"],
        is_container & (n_texts > 1),
        group_sizes[sibling_group] > 1,
    ):
        ancestor = nearest_ancestor(flags)
        node_stats = (
            clean_share,
            group_share,
            n_headlines,
            boilerplate_ratio,
            ratio(prose, chars),
            group_sizes[sibling_group],
            n_texts,
            depth,
        )
        ancestor_features += [values[ancestor] for values in node_stats]
    sibling_features = [
        sibling_sum(np.ones(n_nodes)),
        sibling_sum(is_kind["paragraph"]),
        group_sizes[sibling_group],
        group_share,
        nodes.kind[parent],
        ratio(prose, prose[parent]),
        ratio(prose, max_child_prose[parent]),
        ratio(preceding_sum(node_prose), prose[page]),
        preceding_sum(is_kind["headline"]),
        preceding_sum(is_kind["headline"] & is_clean),
    ]
    return np.array(
        density_features + markup_features + ancestor_features + sibling_features,
        np.float32,
    )
