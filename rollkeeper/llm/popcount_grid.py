"""Exact Hamming-distance self-join of 64-bit fingerprints, implemented as a grid range join on popcounts.

Each fingerprint is split into segments, and each segment's popcount becomes one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints.

Candidate pairs are generated on grids of unit cells. Each point is replicated to its own cell and all cells
within half the join radius, so two points in range share a cell midway between them. Using all axes would
take about a thousand cells per point. Instead, the axes are grouped, with one grid per combination of groups.
The grid that omits the groups where two points differ most covers only part of their distance, so a much
smaller replication radius (``reach``) is enough. Within a cell, pairs are filtered by the Manhattan bound
over all axes and then by exact Hamming distance.

Three grids of two groups each need even fewer cells. With the groups in cyclic order, two points at most 4
apart differ by at most (2, 0) or at most (1, 1) in some pair of consecutive groups. Only one of the points
therefore needs replicating along a grid's second group: the one farther from the midpoint popcount.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollkeeper.llm.batches import run_starts, rebatch_by_key
from rollkeeper.plans.joins import salted_lookup_join
from rollkeeper.plans.scratch import materialize

# Expected number of rows in the skew-detection sample for a cell that fills one block.
SAMPLE_HITS = 16

# Each point expands to dozens of rows, so input file size is a poor estimate of task size.
POINTS_PER_TASK = 200_000


@dataclass(frozen=True)
class PopcountGrid:
    """The join radius (``max_distance``) and grid layout. The layout affects only performance.

    With the defaults, a point is replicated to about 67 cells, and about 1 in 700,000 unrelated pairs collide.
    Wider segments are less selective: at 8 bits, 1 in 200 unrelated pairs passes even the full Manhattan bound.
    For a larger radius, choose groups that keep ``reach`` at 1. Cells with over ``block_rows`` points are split.
    """

    max_distance: int = 4
    segment_bits: int = 2
    axis_groups: int = 3
    groups_per_grid: int = 2
    block_rows: int = 2048

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if not 1 <= self.groups_per_grid <= self.axis_groups <= 64 // self.segment_bits:
            raise ValueError(
                "A grid needs at least one group of axes, and a group at least one axis"
            )

    @property
    def reach(self) -> int:
        """Replication radius: half the distance on the best grid in the worst case of evenly spread differences."""
        group_distances = [
            (self.max_distance + group) // self.axis_groups
            for group in range(self.axis_groups)
        ]
        return (sum(group_distances[: self.groups_per_grid]) + 1) // 2

    def points(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the popcounts of the fingerprints, with one row per segment."""
        segments = fingerprints.view(np.uint64) >> self._shifts() & np.uint64(
            (1 << self.segment_bits) - 1
        )
        return np.bitwise_count(segments).astype(np.int8)

    def unary_points(self, fingerprints: np.ndarray) -> np.ndarray:
        """Unary-encode each point as a uint64, so Hamming distance between codes equals Manhattan distance."""
        unary_codes = (
            np.uint64(1) << self.points(fingerprints).astype(np.uint64)
        ) - np.uint64(1)
        return np.bitwise_or.reduce(unary_codes << self._shifts(), axis=0)

    def _shifts(self) -> np.ndarray:
        return np.arange(0, 64, self.segment_bits, dtype=np.uint64)[:, None]

    def _grids(self) -> list[tuple[np.ndarray, set[int]]]:
        """Return each grid's axes and the subset along which points replicate only towards the midpoint."""
        groups = np.array_split(np.arange(64 // self.segment_bits), self.axis_groups)
        if (self.axis_groups, self.groups_per_grid, self.reach) == (3, 2, 1):
            return [
                (np.concatenate([first, second]), set(second))
                for first, second in pairwise([*groups, groups[0]])
            ]
        return [
            (np.concatenate(subset), set())
            for subset in combinations(groups, self.groups_per_grid)
        ]

    def enter_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each fingerprint to every ``cell``, across all grids, needed to find its candidate matches."""
        grids = self._grids()
        midpoint = self.segment_bits // 2
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            points = self.points(fingerprints)
            for grid_index, (axes, inward_axes) in enumerate(grids):
                strides = len(grids) * (self.segment_bits + 1) ** np.arange(len(axes))
                base_cells = grid_index + strides @ points[axes]
                for offset in _steps(len(axes), self.reach):
                    cells = base_cells
                    is_valid = np.ones(len(base_cells), bool)
                    for axis, delta in offset:
                        shifted = points[axes[axis]] + delta
                        cells = cells + delta * strides[axis]
                        is_valid &= (shifted >= 0) & (shifted <= self.segment_bits)
                        if axes[axis] in inward_axes:
                            is_valid &= (
                                (shifted <= midpoint)
                                if delta > 0
                                else (shifted >= midpoint)
                            )
                    yield pa.record_batch(
                        {"cell": cells[is_valid], "fingerprint": fingerprints[is_valid]}
                    )

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges spanning the components formed by matches within tiles. Input must be sorted by ``tile``."""
        for rows in rebatch_by_key(batches, "tile"):
            sizes = np.diff(run_starts(rows["tile"]), append=len(rows["tile"]))
            fingerprints, nodes = np.unique(
                rows["fingerprint"][np.repeat(sizes > 1, sizes)], return_inverse=True
            )
            roots = self._leaders(fingerprints, nodes, sizes[sizes > 1])
            is_child = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"a": fingerprints[roots[is_child]], "b": fingerprints[is_child]}
            )

    def _leaders(
        self, fingerprints: np.ndarray, nodes: np.ndarray, tile_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the root (lowest index) of each fingerprint's component. ``nodes`` lists indices tile by tile.

        Comparisons are vectorized across tiles, one row offset at a time. A tile is skipped once it forms a single
        component, so a dense cluster costs far less than comparing all its pairs.
        """
        bits = fingerprints.view(np.uint64)
        unary = self.unary_points(fingerprints)[nodes]
        last_rows = np.repeat(np.cumsum(tile_sizes) - 1, tile_sizes)
        roots = np.arange(len(fingerprints))
        rows = np.arange(len(nodes))
        offset = 1
        while len(rows := rows[rows + offset <= last_rows[rows]]):
            candidates = rows[
                np.bitwise_count(unary[rows] ^ unary[rows + offset])
                <= self.max_distance
            ]
            a = nodes[candidates]
            b = nodes[candidates + offset]
            is_match = np.bitwise_count(bits[a] ^ bits[b]) <= self.max_distance
            _union_components(roots, a[is_match], b[is_match])
            if offset.bit_count() == 1:
                root_changes = np.cumsum(np.diff(roots[nodes], prepend=0) != 0)
                rows = rows[root_changes[rows] != root_changes[last_rows[rows]]]
            offset += 1
        return roots


def _steps(num_axes: int, radius: int) -> Iterator[tuple[tuple[int, int], ...]]:
    """Yield every offset within Manhattan distance ``radius``, as its nonzero (axis, delta) pairs."""
    yield ()
    for axis in range(num_axes):
        for length in range(1, radius + 1):
            for prefix in _steps(axis, radius - length):
                yield (*prefix, (axis, length))
                yield (*prefix, (axis, -length))


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each (``a``, ``b``) pair in place. Every node points directly to its root before and after the call."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_spanning_edges(fingerprints: DataFrame, grid: PopcountGrid) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints giving the same components as all pairs in range.

    Each tile emits fewer edges than it has points, so a dense cluster is never expanded into all its pairs.
    """
    num_tasks = max(
        fingerprints.count() // POINTS_PER_TASK,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    points = fingerprints.select("fingerprint").repartition(num_tasks, "fingerprint")
    sample = points.filter(
        pmod(xxhash64("fingerprint", lit(0)), grid.block_rows) < SAMPLE_HITS
    )
    cells, sample_cells = (
        df.mapInArrow(grid.enter_cells, "cell long, fingerprint long")
        for df in (points, sample)
    )
    num_blocks = ceil(count("*") / min(SAMPLE_HITS, grid.block_rows)).alias("blocks")
    hot_cells = materialize(
        sample_cells.groupBy("cell").agg(num_blocks).filter(col("blocks") > 1),
        "crowded-cells",
    )

    tiles = _split_cells_into_tiles(
        salted_lookup_join(cells, hot_cells, ["cell"], like=sample_cells)
    )
    # Sort on both columns so that a retried task emits identical edges.
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_tiles.mapInArrow(grid.link_tiles, "a long, b long")


def _split_cells_into_tiles(cells: DataFrame) -> DataFrame:
    """Map each regular cell to one tile. Hash-partition hot cells into blocks, with one tile per pair of blocks."""
    num_blocks = coalesce("blocks", lit(1))
    own_block = pmod(xxhash64("fingerprint"), num_blocks).alias("own")
    block_pairs = cells.select(
        "*", own_block, explode(sequence(lit(0), num_blocks - 1)).alias("other")
    )
    pair_hash = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    # Cell ids are small, so unlike a hash they compress well as the last column in the shuffle.
    tile = when(isnull("blocks"), col("cell")).otherwise(pair_hash).alias("tile")
    return block_pairs.filter(isnull("blocks") | (col("own") != col("other"))).select(
        "fingerprint", tile
    )
