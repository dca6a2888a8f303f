"""Language-independent numeric features for DOM nodes."""

import numpy as np

from wharfline.llm.dom import Forest, Trait

CONTENT_TRAITS = Trait.ARTICLE | Trait.MAIN | Trait.CONTENT_WORD
BOILERPLATE_TRAITS = Trait.FURNITURE | Trait.FURNITURE_WORD | Trait.FORM


def node_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix with one row per feature and one column per node."""
    subtree_stats = _subtree_statistics(forest)
    inherited = ("link_density", "page_share", "prose_share", "titles")
    parent = forest.parent
    grandparent = forest.parent[forest.parent]
    features = [
        forest.depth,
        *(forest.has(trait) for trait in Trait),
        *(
            forest.has(trait)[parent]
            for trait in (Trait.TITLE, Trait.PARAGRAPH, Trait.CONTAINER)
        ),
        *subtree_stats.values(),
        *(
            subtree_stats[name][ancestor]
            for name in inherited
            for ancestor in (parent, grandparent)
        ),
        *_sibling_statistics(forest, subtree_stats["characters"]),
        *_ancestor_features(forest, subtree_stats),
        *_position_features(forest),
    ]
    return np.array(features, dtype=np.float32)


def _subtree_statistics(forest: Forest) -> dict[str, np.ndarray]:
    subtree_chars = forest.subtree_sums(forest.characters)
    link_chars = forest.subtree_sums(forest.link_characters)
    non_link_chars = subtree_chars - link_chars
    page_non_link_chars = non_link_chars[forest.levels[0]][forest.page]
    prose_chars = non_link_chars * forest.has(Trait.PARAGRAPH | Trait.TEXT)
    return {
        "characters": subtree_chars,
        "text_density": subtree_chars
        / forest.subtree_sums(np.ones_like(subtree_chars)),
        "link_density": _ratio(link_chars, subtree_chars),
        "page_share": _ratio(non_link_chars, page_non_link_chars),
        "prose_share": _ratio(
            np.bincount(forest.parent, prose_chars, len(prose_chars)),
            page_non_link_chars,
        ),
        "blocks": forest.subtree_sums(forest.has(Trait.TEXT)),
        "titles": forest.subtree_sums(forest.has(Trait.TITLE)),
        "landmarks": forest.subtree_sums(forest.has(CONTENT_TRAITS)),
    }


def _sibling_statistics(forest: Forest, subtree_chars: np.ndarray) -> list[np.ndarray]:
    """Return each node's sibling counts (total and same-trait) and size relative to its siblings."""
    sibling_counts = np.bincount(forest.parent)[forest.parent]
    group_keys = (forest.parent << len(Trait)) | forest.traits
    _, group_ids, group_sizes = np.unique(
        group_keys, return_inverse=True, return_counts=True
    )
    parent_share = _ratio(subtree_chars, subtree_chars[forest.parent])
    return [
        sibling_counts,
        group_sizes[group_ids],
        parent_share,
        parent_share * sibling_counts,
    ]


def _ancestor_features(
    forest: Forest, subtree_stats: dict[str, np.ndarray]
) -> list[np.ndarray]:
    """Return the distance and subtree statistics for the nearest ancestor-or-self of each type, if any."""
    trait_masks = [
        forest.has(traits)
        for traits in (CONTENT_TRAITS, BOILERPLATE_TRAITS, Trait.ARTICLE, Trait.HEADER)
    ]
    nearest = [
        forest.nearest(mask) for mask in (*trait_masks, subtree_stats["titles"] > 0)
    ]
    features = [forest.depth[nearest[0]] - forest.depth[nearest[1]]]
    for ancestor in nearest:
        stats = [forest.depth - forest.depth[ancestor]]
        stats += [
            subtree_stats[name][ancestor]
            for name in ("page_share", "titles", "landmarks")
        ]
        features += [np.where(forest.depth[ancestor] > 0, stat, -1) for stat in stats]
    return features


def _position_features(forest: Forest) -> list[np.ndarray]:
    """Return the fractions of the page's text and titles that precede each node."""
    features = []
    for values in (forest.characters, forest.has(Trait.TITLE).astype(int)):
        prefix_sums = np.cumsum(values) - values
        page_prefix_sums = prefix_sums - prefix_sums[forest.levels[0]][forest.page]
        features.append(
            _ratio(page_prefix_sums, np.bincount(forest.page, values)[forest.page])
        )
    return features


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
