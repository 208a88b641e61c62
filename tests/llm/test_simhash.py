"""Test SimHash fingerprints and near-duplicate grouping against brute-force reference implementations."""

import random
import re
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from rollkeeper.llm.popcount_grid import PopcountGrid
from rollkeeper.llm.queries import simhash_groups
from rollkeeper.llm.simhash import drop_near_duplicates, group_fingerprints, simhash
from tests.llm.corpora import (
    make_documents,
    numbered,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, row_multiset, read_rows


def plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(bits)).min(axis=1), labels
    ):
        labels = new_labels
    return dict(enumerate(labels.tolist()))


def get_grid_cells(fingerprints, grid):
    points = pa.record_batch(
        {"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)}
    )
    cells = defaultdict(set)
    for batch in grid.enter_cells([points]):
        for fingerprint, cell in zip(
            batch["fingerprint"].to_pylist(), batch["cell"].to_pylist()
        ):
            cells[fingerprint % 2**64].add(cell)
    return cells


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "A b\tC",
        "a b c d",
        "a b c d e",
        "É\xa0é x\x1cy",
        "a b " * 9,
        random_text(0, 70_000),
    ]
    actual = (
        numbered(spark, texts).orderBy("doc_id").select(simhash(col("text"))).collect()
    )
    assert [value % 2**64 for (value,) in actual] == list(map(plain_simhash, texts))


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize(
    "grid",
    [
        PopcountGrid(block_rows=32),
        PopcountGrid(max_distance=3, segment_bits=16, axis_groups=1, groups_per_grid=1),
        PopcountGrid(max_distance=6, segment_bits=4, axis_groups=3, groups_per_grid=1),
    ],
    ids=["crowded cells", "one wide grid", "larger radius"],
)
def test_groups_match_all_pairs_comparison(spark, grid):
    rng = random.Random(1)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    bases = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    boundary_cases = [
        flip_bits(base, grid.max_distance + i % 2) for i, base in enumerate(bases)
    ]
    dense_cluster = [flip_bits(bases[2], rng.randint(0, 6)) for _ in range(300)]
    chain = [bases[3]]
    for _ in range(12):
        chain.append(flip_bits(chain[-1], grid.max_distance))
    fingerprints = rng.sample(bases + boundary_cases + dense_cluster + chain, 917)

    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    groups = group_fingerprints(
        spark.createDataFrame(enumerate(signed), "doc_id long, fingerprint long"), grid
    )
    assert dict(groups.select("doc_id", "component_id").collect()) == reference_groups(
        fingerprints, grid.max_distance
    )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(2, 2), (3, 2), (4, 2), (4, 4), (4, 16), (5, 8)]
)
def test_fingerprints_within_max_distance_always_share_a_cell(
    max_distance, segment_bits
):
    rng, pairs = random.Random(2), []
    groups = [
        bits.ravel().tolist()
        for bits in np.array_split(np.arange(64).reshape(-1, segment_bits), 3)
    ]
    for distance in range(1, max_distance + 1):
        for selected_groups in combinations_with_replacement(groups, distance):
            for base in [
                0,
                2**64 - 1,
                2**64 // 3,
                *(rng.getrandbits(64) for _ in range(200)),
            ]:
                pairs.append(
                    (
                        base,
                        base ^ sum({1 << rng.choice(bits) for bits in selected_groups}),
                    )
                )
    cells = get_grid_cells(
        [value for pair in pairs for value in pair],
        PopcountGrid(max_distance, segment_bits),
    )
    assert all(cells[a] & cells[b] for a, b in pairs)


def test_fingerprints_map_to_about_67_cells_on_average():
    rng = random.Random(3)
    cells = get_grid_cells([rng.getrandbits(64) for _ in range(2000)], PopcountGrid())
    assert sum(map(len, cells.values())) / len(cells) < 68


def test_report_matches_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
        )
    )
    fingerprints = list(map(plain_simhash, texts))
    expected = (
        (ids[i], f"{fingerprints[i]:016x}", ids[root])
        for i, root in reference_groups(fingerprints, 4).items()
    )
    assert_rows(simhash_groups(spark, data_dir), *expected)


def test_deduplication_keeps_one_unchanged_document_per_group(spark):
    long_text = random_text(0, 5_000)
    rows = [
        (3, long_text),
        (2, f"{long_text} more"),
        *[(4, random_text(1, 50))] * 2,
        (None, "x"),
        (5, None),
        (6, " "),
    ]
    docs = with_clashing_columns(make_documents(spark, *rows))
    result = drop_near_duplicates(docs)
    assert row_multiset(result, "doc_id") == {
        (2,): 1,
        (4,): 1,
        (5,): 1,
    } and row_multiset(result) <= row_multiset(docs)
