"""Tests comparing multi-pattern search and the contamination report with brute-force implementations."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollkeeper.llm.batches import sizes_to_offsets
from rollkeeper.llm.decontamination import drop_contaminated, find_contamination
from rollkeeper.llm.wu_manber import Patterns
from tests.llm.corpora import (
    make_documents,
    numbered,
    random_text,
    with_clashing_columns,
)
from tests.support import row_multiset, plan_text


def make_benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@settings(deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_search_finds_all_occurrences(rng):
    text = bytes(rng.choices(b"ab\0", [9, 3, 1], k=rng.randrange(1_500)))
    spans = [
        (rng.randrange(len(text) + 1), rng.randint(1, 60))
        for _ in range(rng.randrange(12))
    ]
    patterns = [text[start : start + length] or b"b" for start, length in spans]
    offsets = sizes_to_offsets([len(pattern) for pattern in patterns])
    occurrences = Patterns.compile(
        b"".join(patterns), offsets[:-1], offsets[1:]
    ).occurrences(text)
    matches = [
        (start, pattern_id)
        for start, pattern_ids in occurrences
        for pattern_id in pattern_ids
    ]
    candidates = product(range(len(text)), range(len(patterns)))
    assert sorted(matches) == [
        (start, pattern_id)
        for start, pattern_id in candidates
        if text.startswith(patterns[pattern_id], start)
    ]


def test_duplicate_and_templated_patterns_need_few_comparisons(monkeypatch):
    template = b"which of the following statements is true of %d?"
    patterns = [template % i for i in range(3_000)] + [template % 7] * 3_000
    offsets = sizes_to_offsets([len(pattern) for pattern in patterns])
    compiled = Patterns.compile(b"".join(patterns), offsets[:-1], offsets[1:])
    compared_ids = []
    monkeypatch.setattr(
        Patterns,
        "spelling",
        lambda _, pattern_id: compared_ids.append(pattern_id) or patterns[pattern_id],
    )
    [(position, pattern_ids)] = compiled.occurrences(template % 7 + template % 5_000)
    assert (
        position == 0
        and sorted(pattern_ids) == [7, *range(3_000, 6_000)]
        and len(compared_ids) < 100
    )


def reference_report(text, items, ngram_size):
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(value)) for item_id, value in items):
        for ngram in (
            item_words[start : start + ngram_size]
            for start in range(max(len(item_words) - ngram_size + 1, 1))
            if item_words
        ):
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(ngram)] == ngram
            ):
                hit_positions |= set(range(start, start + len(ngram)))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150], ids=["one shard", "several"])
def test_report_matches_brute_force(spark, shard_bytes):
    rng = random.Random(2)

    def generate_text(num_words):
        words = rng.choices(["a", "B", "ab", "é", "7"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, generate_text(rng.randint(3, 9))) for item_id in range(5, 25)]
    items += [(None, "é é"), (9, "Zed"), (9, "Zed"), (30, None), (31, "?!")]
    texts = [
        None,
        "",
        "zed",
        "zeds",
        "é",
        "é",
        *(generate_text(rng.randrange(60)) for _ in range(80)),
    ]
    report_df = find_contamination(
        numbered(spark, texts), make_benchmark(spark, *items), 4, shard_bytes
    ).orderBy("doc_id")
    actual = [
        tuple(row)
        for row in report_df.select("n_words", "hit_words", "item_ids").collect()
    ]
    assert actual == [reference_report(text, items, 4) for text in texts]


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, f"{random_text(5, 90_000)} {random_text(0, 10).upper()}"),
        (2, random_text(0, 9)),
        (2, random_text(0, 9)),
        (None, None),
    ]
    documents_df = with_clashing_columns(
        make_documents(spark, *rows, (None, random_text(0, 10)))
    )
    clean_df = drop_contaminated(
        documents_df, make_benchmark(spark, (1, random_text(0, 30)))
    )
    assert row_multiset(clean_df, "doc_id") == {(2,): 2, (None,): 1} and row_multiset(
        clean_df
    ) <= row_multiset(documents_df)
    assert plan_text(clean_df).count("in_blocks(") == 1
    assert row_multiset(
        drop_contaminated(documents_df, make_benchmark(spark))
    ) == row_multiset(documents_df)
