"""Vectorized feature extraction for the nodes of a DOM forest. All features are language-independent."""

import numpy as np

from starmart.llm.dom import CUES, KIND, Forest
from starmart.llm.text import sizes_to_bounds, run_starts

_CUE_BIT = {name: 1 << bit for bit, name in enumerate(CUES)}


class ForestArrays:
    """Columnar representation of a forest, with subtree aggregation and ancestor lookup."""

    def __init__(self, forest: Forest):
        self.parent, self.kind, self.cues = np.array(forest.nodes).T
        self.run_node, char_counts, is_link, is_main = (
            np.array(forest.runs, np.int64).reshape(-1, 4).T
        )
        self.node = np.arange(len(self.parent))
        self.is_root = self.parent == self.node

        self.depth, self.root = (~self.is_root).astype(np.int64), self.parent
        while not self.is_root[self.root].all():
            self.depth, self.root = (
                self.depth + self.depth[self.root],
                self.root[self.root],
            )
        last_child = self.node.copy()
        np.maximum.at(last_child, self.parent, self.node)
        self.end = _resolve_pointers(last_child) + 1

        self.own_text, own_links, own_main = (
            np.bincount(self.run_node, char_counts * mask, len(self.node))
            for mask in (1, is_link, is_main)
        )
        self.own_prose = self.own_text - own_links
        self.text, self.links, self.main_text = map(
            self.below, (self.own_text, own_links, own_main)
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = sizes_to_bounds(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def among_children(self, values: np.ndarray | int) -> np.ndarray:
        return np.bincount(self.parent, values * ~self.is_root, len(self.node))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to the page root."""
        return _resolve_pointers(np.where(mask, self.node, self.parent))


def node_features(dom: ForestArrays) -> np.ndarray:
    """Build the feature matrix, with shape (n_features, n_nodes)."""
    node = dom.node
    parent = dom.parent
    root = dom.root
    depth = dom.depth
    text_len = dom.text
    is_content = dom.cues == _CUE_BIT["content"]
    is_boilerplate = dom.cues > _CUE_BIT["content"]
    is_landmark = dom.kind == KIND["landmark"]
    is_headline = dom.kind == KIND["headline"]
    subtree_size = dom.end - node
    page_text_len = text_len[root] + 1
    link_density = dom.links / (text_len + 1)
    n_headlines = dom.below(is_headline)
    n_controls = dom.below(dom.cues & _CUE_BIT["form"] > 0)
    n_paragraphs = dom.below(dom.kind == KIND["paragraph"])
    text_before = sizes_to_bounds(dom.own_text)
    headlines_before = sizes_to_bounds(is_headline)
    n_siblings = dom.among_children(1)[parent]
    parent_kind_key = parent * len(KIND) + dom.kind

    # An element that wraps the whole page is not boilerplate, regardless of its cues.
    n_signals = dom.below(is_content | is_landmark | is_headline)
    is_wrapper = (subtree_size > 0.6 * subtree_size[root]) & (
        n_signals - (is_content | is_landmark) >= np.maximum(n_signals[root], 1)
    )
    boilerplate_ancestor = dom.nearest(is_boilerplate & ~is_wrapper)
    content_ancestor = dom.nearest(is_content)
    in_boilerplate = boilerplate_ancestor != root
    main_node = _find_main_container(
        dom,
        in_boilerplate,
        content_ancestor != root,
        dom.nearest(is_landmark) != root,
        n_headlines,
    )
    contains_main = (node <= main_node) & (main_node < dom.end)
    common_ancestor = dom.nearest(contains_main)
    branch = dom.nearest(contains_main[parent])

    features = [
        # Tag and attribute cues of the node and its enclosing boilerplate.
        *(dom.kind == kind for kind in KIND.values()),
        is_content,
        is_boilerplate,
        is_wrapper,
        in_boilerplate,
        *(dom.cues[boilerplate_ancestor] & bit > 0 for bit in _CUE_BIT.values()),
        np.where(in_boilerplate, depth - depth[boilerplate_ancestor], -1),
        np.where(content_ancestor != root, depth - depth[content_ancestor], -1),
        depth[content_ancestor] - depth[boilerplate_ancestor],
        in_boilerplate & ~contains_main[boilerplate_ancestor],
        in_boilerplate
        & (
            dom.cues[boilerplate_ancestor] & ~(_CUE_BIT["header"] | _CUE_BIT["content"])
            > 0
        ),
        dom.nearest(is_landmark) != root,
        dom.nearest(is_headline) != root,
        # Text and link density of the subtree.
        np.log1p(text_len),
        np.log1p(text_len / subtree_size),
        np.log1p(subtree_size),
        text_len / page_text_len,
        link_density,
        link_density[parent],
        n_headlines > 0,
        # Depth, position and siblings.
        depth,
        (text_before[node] - text_before[root]) / page_text_len,
        headlines_before[node] > headlines_before[root],
        headlines_before[dom.end[root]] > headlines_before[dom.end],
        np.log1p(n_siblings),
        np.bincount(parent_kind_key)[parent_kind_key] / (n_siblings + 1),
        text_len / (text_len[parent] + 1),
        np.log1p(text_len * n_siblings / (text_len[parent] + 1)),
        # Position relative to the main container, and the node's branch under their lowest common ancestor.
        contains_main,
        depth[main_node] - depth[common_ancestor],
        depth - depth[common_ancestor],
        node < main_node,
        dom.nearest(is_content | is_landmark)[common_ancestor] != root,
        link_density[branch],
        n_headlines[branch] > 0,
        n_controls[branch] > 0,
        np.log1p(n_paragraphs[branch]),
        dom.kind[branch] == KIND["box"],
        (dom.kind[branch] == dom.kind[main_node])
        & (dom.cues[branch] == dom.cues[main_node]),
    ]
    return np.array(features, np.float32)


def _find_main_container(
    dom: ForestArrays,
    in_boilerplate: np.ndarray,
    in_content: np.ndarray,
    in_landmark: np.ndarray,
    n_headlines: np.ndarray,
) -> np.ndarray:
    """For each node, return its page's container with the most direct non-link text, weighted by enclosing cues.

    A container with no cues or headline may be just a paragraph or section, so it also counts toward its parent.
    """
    containers = dom.nearest(
        np.isin(dom.kind, [KIND["box"], KIND["landmark"], KIND["cell"]])
    )
    prose_len = np.bincount(containers, dom.own_prose, len(dom.node))
    prose_len += 0.75 * dom.among_children(
        prose_len * (dom.cues == 0) * (n_headlines == 0)
    )
    scores = (
        np.sqrt(prose_len)
        * np.where(in_boilerplate, 0.01, 1 + in_content + in_landmark)
        * (1 + (n_headlines > 0))
    )
    order = np.lexsort((-scores, dom.root))
    return order[run_starts(dom.root)][np.cumsum(dom.is_root) - 1]


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its terminal node using pointer jumping."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers
