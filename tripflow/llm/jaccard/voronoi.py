"""Task-level metric similarity join: partition sets around pivots and join regions that fit in memory.

Jaccard distance is a metric. If two sets are within the distance threshold e and their nearest pivots are p and q,
then by the triangle inequality the first is at most 2e farther from q than from p. It is therefore enough to
replicate each set to the later regions whose 2e window contains it (Jacox and Samet, 2008; Silva and Reed, 2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tripflow.llm.arrays import concat_ranges

NUM_PIVOTS = 16

_LEAF_SIZE = 8
_EPSILON = 1e-9


class SetIndex:
    """Inverted index for computing exact Jaccard distances from a query set to all indexed sets."""

    def __init__(self, sets: Sequence[np.ndarray], min_percent: int) -> None:
        self._min_percent = min_percent
        self._sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        self._shingles, self._holders = (
            shingles[order],
            np.repeat(np.arange(len(sets)), self._sizes)[order],
        )

    def measure(self, queries: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard distances and a mask of pairs that meet the threshold, both shaped (queries, sets)."""
        overlaps = np.array([self._overlaps(query) for query in queries])
        unions = np.array([[len(query)] for query in queries]) + self._sizes - overlaps
        return 1 - overlaps / unions, 100 * overlaps >= self._min_percent * unions

    def _overlaps(self, query: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._shingles, query)
        counts = np.searchsorted(self._shingles, query, side="right") - starts
        return np.bincount(
            self._holders[concat_ranges(starts, counts)], minlength=len(self._sizes)
        )


def assign_voronoi_regions(
    set_distances: np.ndarray, pivot_distances: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return a (regions, sets) membership mask, given each pivot's distances to the sets and pivots.

    A pivot within an earlier pivot's window would not separate any sets, so it gets no region. The last region
    holds outliers that are far from every pivot. It acts as a pivot at a constant distance from all sets, so it
    needs only half the window width, and its own sets are never replicated.
    """
    max_distance = (100 - min_percent) / 100 + _EPSILON
    centres: list[int] = []
    for pivot, distances in enumerate(pivot_distances):
        if (distances[centres] > 2 * max_distance).all():
            centres.append(pivot)
    outlier_distance = max(max_distance, 1 - 2 * max_distance - _EPSILON)
    distances = np.vstack(
        [set_distances[centres], np.full(set_distances.shape[1], outlier_distance)]
    )
    windows = np.array([[2 * max_distance]] * len(centres) + [[max_distance]])
    is_nearest_or_later = np.arange(len(distances))[:, None] >= distances.argmin(axis=0)
    return is_nearest_or_later & (distances - distances.min(axis=0) <= windows)


def partition_slice(members: pa.Table, pivots: pa.Table, min_percent: int) -> pa.Table:
    """Return one row per member and ``child`` region it belongs to.

    Members with the same ``label`` are known to be connected. A member that matches a pivot inherits the label of
    that pivot's component, which avoids most pairwise comparisons within large near-duplicate clusters.
    """
    if not len(members):
        return members.append_column("child", pa.array([], pa.int64()))
    pivots = pivots.sort_by("place")
    pivot_sets = _extract_shingle_sets(pivots)
    pivot_labels = pivots["label"].to_numpy()
    labels = members["label"].to_numpy()
    pivot_distances, pivot_matches = SetIndex(pivot_sets, min_percent).measure(
        pivot_sets
    )
    member_distances, member_matches = SetIndex(
        _extract_shingle_sets(members), min_percent
    ).measure(pivot_sets)
    components = pivot_labels.copy()
    for neighbours in pivot_matches:
        _merge_labels(components, neighbours)
    component_sizes = (components == components[:, None]).sum(axis=1, keepdims=True)
    pivot_scores = component_sizes * (
        member_matches | (pivot_labels[:, None] == labels)
    )
    new_labels = np.where(
        pivot_scores.any(axis=0), components[pivot_scores.argmax(axis=0)], labels
    )
    child_indices, member_indices = np.nonzero(
        assign_voronoi_regions(member_distances, pivot_distances, min_percent)
    )
    members = members.set_column(
        members.schema.get_field_index("label"), "label", pa.array(new_labels)
    )
    return members.take(member_indices).append_column("child", pa.array(child_indices))


def join_tile(members: pa.Table, min_percent: int) -> pa.Table:
    """Find a tile's connected components and return ``doc_id`` and component ``label`` where the two differ."""
    sets = _extract_shingle_sets(members)
    labels = members["label"].to_numpy().copy()
    rng = np.random.default_rng(0)
    regions = [np.arange(len(sets))]
    while regions:
        region = regions.pop()
        if len(region) < 2 or (labels[region] == labels[region[0]]).all():
            continue
        index = SetIndex([sets[member] for member in region], min_percent)
        if len(region) > _LEAF_SIZE:
            _, matches, children = _partition_region(
                region, sets, index, rng, min_percent
            )
            for neighbours in matches:
                _merge_labels(labels, region[neighbours])
            if children:
                regions.extend(children)
                continue
        # Skip the largest known component: it is already connected, and the other members' queries cover it.
        _, first_indices, sizes = np.unique(
            labels[region], return_index=True, return_counts=True
        )
        representative = region[first_indices[sizes.argmax()]]
        for member in region:
            if labels[member] != labels[representative]:
                _merge_labels(labels, region[index.measure([sets[member]])[1][0]])
    ids = members["doc_id"].to_numpy()
    return pa.table({"doc_id": ids[ids != labels], "label": labels[ids != labels]})


def iter_tile_edges(members: pa.Table, min_percent: int) -> Iterator[pa.RecordBatch]:
    """Yield every edge in a tile at least once, as ``doc_id``, a greater ``other_id`` and their ``similarity``.

    Edges are streamed one member at a time because they can far outnumber the members. A two-slice tile skips
    edges within a single ``slice``, which are emitted by that slice's own tile.
    """
    sets = _extract_shingle_sets(members)
    ids = members["doc_id"].to_numpy()
    slices = members["slice"].to_numpy()
    is_single_slice = slices.min() == slices.max()
    rng = np.random.default_rng(0)
    regions = [np.arange(len(sets))]
    while regions:
        region = regions.pop()
        if len(region) < 2:
            continue
        index = SetIndex([sets[member] for member in region], min_percent)
        query_positions = np.arange(len(region))
        unvisited = np.ones(len(region), dtype=bool)
        if len(region) > _LEAF_SIZE:
            pivots, _, children = _partition_region(
                region, sets, index, rng, min_percent
            )
            regions.extend(children)
            query_positions = pivots if children else query_positions
        for position, member in zip(query_positions, region[query_positions]):
            unvisited[position] = False
            (distances,), (matches,) = index.measure([sets[member]])
            edge_mask = (
                matches
                & unvisited
                & (ids[region] != ids[member])
                & (is_single_slice | (slices[region] != slices[member]))
            )
            if edge_mask.any():
                doc_id = ids[member]
                neighbour_ids = ids[region[edge_mask]]
                endpoints = {
                    "doc_id": np.minimum(doc_id, neighbour_ids),
                    "other_id": np.maximum(doc_id, neighbour_ids),
                }
                yield pa.record_batch(
                    {**endpoints, "similarity": 1 - distances[edge_mask]}
                )


def _partition_region(
    region: np.ndarray,
    sets: Sequence[np.ndarray],
    index: SetIndex,
    rng: np.random.Generator,
    min_percent: int,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sample pivots and return their positions, match masks and child regions (empty if splitting saves no work)."""
    pivots = rng.choice(len(region), min(NUM_PIVOTS, len(region) // 4), replace=False)
    distances, matches = index.measure([sets[member] for member in region[pivots]])
    children = assign_voronoi_regions(distances, distances[:, pivots], min_percent)
    # Exclude the pivots, which have already been compared with every member.
    children[:, pivots] = False
    should_split = (children.sum(axis=1) ** 2).sum() <= 0.9 * len(region) ** 2
    return (
        pivots,
        matches,
        [region[child] for child in children] if should_split else [],
    )


def _extract_shingle_sets(members: pa.Table) -> list[np.ndarray]:
    shingle_lists = members["shingles"].combine_chunks()
    return np.split(
        shingle_lists.flatten().to_numpy(),
        np.cumsum(shingle_lists.value_lengths().to_numpy())[:-1],
    )


def _merge_labels(labels: np.ndarray, connected: np.ndarray) -> None:
    """Merge the components of all ``connected`` members in place, keeping the smallest label."""
    connected_labels = labels[connected]
    if connected_labels.min() != connected_labels.max():
        labels[np.isin(labels, connected_labels)] = connected_labels.min()
