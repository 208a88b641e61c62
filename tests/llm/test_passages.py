"""Test chaining and alignment against quadratic reference implementations, and detection of synthetic passages."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollkeeper.llm.passages.alignment import (
    align_words,
    align_chain,
    split_into_passages,
)
from rollkeeper.llm.passages.chaining import Match, chain_scores
from rollkeeper.llm.passages.excerpts import find_candidate_chains
from rollkeeper.llm.passages.extension import SeedOccurrences
from rollkeeper.llm.passages.holders import find_documents_with_unresolved_seeds
from rollkeeper.llm.passages.repeats import (
    find_repeated_passages,
    remove_repeated_passages,
)
from rollkeeper.llm.passages.rules import PassageRules
from rollkeeper.llm.passages.seeds import shared_seeds
from rollkeeper.llm.queries import repeated_passages
from rollkeeper.plans.scratch import materialize
from tests.llm.corpora import (
    make_documents,
    random_words,
    numbered,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, row_multiset, plan_text, read_rows

SPAN_COLUMNS = ("doc_id", "start", "end", "source_doc_id", "source_start", "source_end")


def edit_distance(words, source):
    row = list(range(len(source) + 1))
    for i, word in enumerate(words, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word != source_word),
                )
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(Match, st.integers(0, 90), st.integers(0, 90), st.integers(1, 20)),
        max_size=25,
    ).map(sorted)
)
def test_chain_scores_match_quadratic_recurrence(matches):
    best_scores = []
    for match in matches:
        candidate_scores = (
            score
            - 0.25 * (match.start - prev.end + match.source_start - prev.source_end)
            for prev, score in zip(matches, best_scores)
            if prev.end <= match.start and prev.source_end <= match.source_start
        )
        best_scores.append(match.length + max([0, *candidate_scores]))
    assert [score for score, _ in chain_scores(matches, 0.25)] == best_scores


@settings(deadline=None, database=None, max_examples=400)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_cost_equals_edit_distance(words, source):
    matches = [Match(*match) for match in align_words(words, source)]
    assert all(
        words[match.start : match.end] == source[match.source_start : match.source_end]
        for match in matches
    )
    assert sum(
        curr.gap_after(prev) for prev, curr in pairwise(matches)
    ) == edit_distance(words, source)


@pytest.mark.parametrize(("vocabulary", "run"), [(30, 1), (5_000, 1), (4, 12)])
def test_seed_occurrence_search_matches_all_pairs_alignment(vocabulary, run):
    rng = random.Random(run)
    rules = PassageRules()
    rows = []
    word_hashes = [rng.getrandbits(32) - (1 << 31) for _ in range(vocabulary)]
    originals = [
        np.repeat(rng.choices(word_hashes, k=50), run).tolist() for _ in range(6)
    ]

    def make_context():
        words = rng.choice(originals)[: min(rng.randrange(70), 46)]
        for position in rng.choices(range(50), k=rng.randrange(12)):
            words[position : position + rng.randrange(3)] = rng.choices(
                word_hashes, k=rng.randrange(3)
            )
        return words[: rules.reach]

    for i in range(150):
        left = make_context()[::-1]
        words = [*left, *word_hashes[:1] * 5, *make_context()]
        rows.append(
            {
                "cell": i // 120,
                "doc_id": i // 2,
                "position": len(left),
                "offset": 0,
                "words": words,
            }
        )

    def has_passage(row, source):
        seed = Match(row["position"], source["position"], 5)
        passages = split_into_passages(
            align_chain(np.array(row["words"]), np.array(source["words"]), [seed]),
            rules,
        )
        return any(
            matches[0].start <= seed.start < matches[-1].end for matches in passages
        )

    expected = {}
    for i, row in enumerate(rows):
        for j, source in enumerate(rows):
            if (
                source["cell"] == row["cell"]
                and source["doc_id"] < row["doc_id"]
                and has_passage(row, source)
            ):
                expected.setdefault(i, j)
    batch = pa.RecordBatch.from_pylist(rows)
    batch = batch.set_column(4, "words", batch["words"].cast(pa.list_(pa.int32())))
    actual = SeedOccurrences(batch, rules).first_passages(np.arange(len(rows)))
    assert {row: source for row, source, _ in actual} == expected and 20 < len(
        expected
    ) < 140


@pytest.mark.parametrize(
    "rules", [PassageRules(), PassageRules(min_matches=12, min_similarity=1)]
)
def test_candidate_filter_prunes_most_chains_without_false_negatives(rules):
    rng, rows, chains = random.Random(0), [], []
    for _ in range(1_000):
        source, edit_rate = (
            rng.choices(range(-200, 200), k=rng.randrange(40, 90)),
            rng.random() ** 0.5,
        )
        words, chain = [], []
        for position, word in enumerate(source):
            if position in (10, 25):
                chain.append(Match(len(words), position, 4))
            is_unchanged = (
                10 <= position < 14 or 25 <= position < 29 or rng.random() > edit_rate
            )
            words += (
                [word]
                if is_unchanged
                else rng.choices(range(-200, 200), k=rng.randrange(3))
            )
        matches = [
            Match(start + 7, source_start + 3, length)._asdict()
            for start, source_start, length in chain
        ]
        rows.append(
            {
                "matches": matches,
                "offset": 7,
                "words": words,
                "source_offset": 3,
                "source_words": source,
            }
        )
        chains.append((words, source, chain))
    batch = pa.RecordBatch.from_pylist(rows)
    for index, name in ((2, "words"), (4, "source_words")):
        batch = batch.set_column(index, name, batch[name].cast(pa.list_(pa.int32())))

    def has_passage(words, source, chain):
        return any(
            split_into_passages(
                align_chain(np.array(words), np.array(source), chain), rules
            )
        )

    expected = {row for row, chain in enumerate(chains) if has_passage(*chain)}
    candidates = find_candidate_chains(batch, rules)
    actual = {
        row: (words.tolist(), source.tolist(), chain)
        for row, words, source, chain in candidates
    }
    assert all(chain == chains[row] for row, chain in actual.items())
    assert expected <= actual.keys() and 20 < len(expected) <= len(actual) < 300


def test_finds_passage_at_match_and_similarity_thresholds(spark):
    passage = random_words(0, 50)
    result = find_repeated_passages(
        numbered(spark, [" ".join(passage), replace_words_at(passage, *range(20, 30))])
    )
    assert_rows(result, (1, 0, 50, 0, 0, 50, 40, 0.8))


def make_two_seed_documents(spark):
    """Run the unresolved-seed lookup on documents 0 to 3, which share two seeds.

    Passages cover every repeat except those of the second seed in documents 1 and 2.
    """
    rows = [
        (doc_id, position, position, None, None)
        for doc_id in range(4)
        for position in (0, 46)
    ]
    seeds = spark.createDataFrame(
        rows, "doc_id long, position int, short long, middle int, long long"
    )
    passages = spark.createDataFrame(
        [(1, 0, 50), (2, 0, 50), (3, 0, 51)], "doc_id long, start long, end long"
    )
    return find_documents_with_unresolved_seeds(
        materialize(shared_seeds(seeds), "shared-seeds"), passages, PassageRules()
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_small_unresolved_seed_lookup_avoids_shuffling_other_seeds(spark):
    assert plan_text(make_two_seed_documents(spark)).count("hashpartitioning") == 1


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("max_seeds", [100, 0], ids=["broadcast", "shuffled"])
def test_lists_each_document_once_up_to_last_unresolved_occurrence(
    spark, monkeypatch, max_seeds
):
    monkeypatch.setattr(
        "rollkeeper.llm.passages.holders.MAX_BROADCAST_SEEDS", max_seeds
    )
    occurrences = make_two_seed_documents(spark).selectExpr("doc_id", "inline(seeds)")
    assert_rows(
        occurrences,
        (0, 46, 46, False, 4, 2),
        (1, 46, 46, True, 4, 2),
        (2, 46, 46, True, 4, 2),
    )


def test_finds_exact_and_edited_passages_and_ignores_short_ones(spark):
    passage = random_words(0, 120)
    edited = [
        *passage[:25],
        "changed",
        *passage[26:55],
        *passage[57:90],
        "added",
        *passage[90:],
    ]
    parts = [
        passage,
        passage[10:60],
        edited,
        passage[:39],
        [word.upper() for word in passage[70:]],
    ]
    texts = [
        f"{random_text(seed, seed)}\n{' '.join(part)}  {random_text(-seed - 9, 30)}"
        for seed, part in enumerate(parts, 1)
    ]
    assert_rows(
        find_repeated_passages(numbered(spark, texts)),
        (1, 2, 52, 0, 11, 61, 50, 1.0),
        (2, 3, 122, 0, 1, 121, 117, 117 / 121),
        (4, 5, 55, 0, 71, 121, 50, 1.0),
    )


def test_finds_passage_whose_phrases_first_occur_in_other_documents(spark):
    passage = random_words(0, 50)
    phrases = [" ".join(passage[start : start + 19]) for start in range(0, 40, 2)]
    result = find_repeated_passages(
        numbered(spark, [*phrases, " ".join(passage), " ".join(passage)])
    )
    assert_rows(result.select(*SPAN_COLUMNS), (21, 0, 50, 20, 0, 50))


def test_finds_edited_passage_of_common_phrases(spark):
    passage = random_words(0, 100)
    phrases = [" ".join(passage[start : start + 9] * 3) for start in range(92)]
    edited = [word if i % 25 != 24 else "changed" for i, word in enumerate(passage)]
    result = find_repeated_passages(
        numbered(spark, [*phrases, " ".join(passage), " ".join(edited)])
    )
    assert_rows(result.select(*SPAN_COLUMNS), (93, 0, 99, 92, 0, 99))


def make_phrase_texts(passage):
    """Return synthetic texts that cover every phrase of the passage but are too short to count as passages."""
    return [
        " ".join(passage[start : start + 30])
        for start in range(0, len(passage) - 20, 10)
    ]


def replace_words_at(passage, *positions):
    """Return the passage as text, with synthetic edits to the words at the given positions."""
    return " ".join(
        f"{word}x" if i in positions else word for i, word in enumerate(passage)
    )


@pytest.mark.parametrize("length", [60, 300])
def test_finds_and_removes_edited_passage_of_frequent_lines(spark, length):
    passage = random_words(0, length)
    positions = range(30, length, 30)
    lines = make_phrase_texts(passage) * 40
    source_id, copy_id = len(lines), len(lines) + 1
    docs = numbered(
        spark,
        [
            *lines,
            " ".join(passage),
            f"before {replace_words_at(passage, *positions)} after",
        ],
    )
    matched = length - len(positions)
    assert_rows(
        find_repeated_passages(docs),
        (copy_id, 1, length + 1, source_id, 0, length, matched, matched / length),
    )
    cleaned = remove_repeated_passages(docs).select("doc_id", "text")
    assert_rows(cleaned, *enumerate([*lines, " ".join(passage), "before after"]))


def test_finds_source_passage_preceded_by_its_own_phrases(spark):
    passage = random_words(0, 60)
    phrases = " ".join(
        f"{line} {random_text(seed, 130)}"
        for seed, line in enumerate(make_phrase_texts(passage), 1)
    )
    result = find_repeated_passages(
        numbered(
            spark, [f"{phrases} {' '.join(passage)}", replace_words_at(passage, 30)]
        )
    )
    assert_rows(result.select(*SPAN_COLUMNS), (1, 0, 60, 0, 640, 700))


@pytest.mark.usefixtures("small_keys_are_hot")
def test_finds_first_source_among_documents_with_reordered_lines(spark):
    passage = random_words(0, 60)
    reordered = [
        f" {random_text(seed, 25)} ".join(reversed(make_phrase_texts(passage)))
        for seed in range(1, 71)
    ]
    # Each synthetic copy has a unique word in the middle.
    copies = [
        " ".join([*passage[:30], f"changed{i}", *passage[31:]]) for i in range(50)
    ]
    result = find_repeated_passages(numbered(spark, [*reordered, *copies]))
    assert_rows(
        result.select(*SPAN_COLUMNS),
        *((doc_id, 0, 60, 70, 0, 60) for doc_id in range(71, 120)),
    )


@pytest.mark.parametrize(("length", "edits"), [(60, 6), (120, 21)])
def test_recall_of_passages_with_random_edits(spark, length, edits):
    texts = []
    for seed in range(100):
        passage, edit_positions = random_words(seed, length), random.Random(
            seed
        ).sample(range(length), edits)
        edited = [
            f"{word}x" if i in edit_positions else word
            for i, word in enumerate(passage)
        ]
        texts += [
            f"{random_text(seed + 100, 80)} {' '.join(passage)}",
            f"{' '.join(edited)} {random_text(seed + 200, 80)}",
        ]
    pairs = row_multiset(
        find_repeated_passages(numbered(spark, texts)), "doc_id", "source_doc_id"
    ).keys()
    assert len(pairs) >= 95 and pairs <= {
        (source_id + 1, source_id) for source_id in range(0, 200, 2)
    }


def test_excludes_unrelated_text_between_two_passages(spark):
    texts = [
        f"{random_text(0, 200)} {random_text(seed, 90)} {random_text(3, 60)}"
        for seed in (1, 2)
    ]
    assert_rows(
        find_repeated_passages(numbered(spark, texts)).select("start", "end"),
        (0, 200),
        (290, 350),
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_frequent_passage_returns_one_row_per_duplicate(spark):
    texts = [f"{random_text(seed, 20)} {random_text(0, 55)}" for seed in range(1, 301)]
    expected = ((doc_id, 20, 75, 0, 20, 75) for doc_id in range(1, 300))
    assert_rows(
        find_repeated_passages(numbered(spark, texts)).select(*SPAN_COLUMNS), *expected
    )


def test_passages_cover_fifty_word_repeats_and_meet_similarity_threshold(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    words_by_doc = {
        row["doc_id"]: row["text"].encode().lower().split()
        for row in read_rows(data_dir, "documents")
    }
    passages = repeated_passages(spark, data_dir).collect()
    covered = {
        (row.doc_id, position)
        for row in passages
        for position in range(row.start, row.end)
    }

    first_seen = {}
    for doc_id, words in sorted(words_by_doc.items()):
        for start in range(len(words) - 49):
            if (
                first_seen.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                < doc_id
            ):
                assert (
                    sum(
                        (doc_id, position) in covered
                        for position in range(start, start + 50)
                    )
                    >= 40
                )
    for row in (row for row in passages if row.end - row.start < 300):
        target = words_by_doc[row.doc_id][row.start : row.end]
        source = words_by_doc[row.source_doc_id][row.source_start : row.source_end]
        assert (
            row.source_doc_id < row.doc_id
            and edit_distance(target, source) <= row.equal_words / 4
        )


def test_passage_removal_handles_edge_cases(spark):
    shared = random_text(0, 60)
    periodic = "la di da " * 4_000
    long_text = random_text(1, 80_000)
    rows = [
        (1, shared),
        (2, f" Before\n{shared}\n\nafter \n"),
        (3, None),
        (4, ""),
        (None, shared),
        (1, shared),
    ]
    rows += [(5, periodic), (6, periodic), (7, long_text), (8, f"{long_text} end")]
    documents = with_clashing_columns(make_documents(spark, *rows))
    cleaned = remove_repeated_passages(documents)
    assert cleaned.columns == documents.columns and row_multiset(cleaned, "spans") == {
        ("theirs",): 8
    }
    expected = {
        1: shared,
        2: " Before\n\nafter \n",
        3: None,
        4: "",
        5: periodic,
        6: " ",
        7: long_text,
        8: " end",
    }
    assert dict(cleaned.select("doc_id", "text").collect()) == expected
    assert remove_repeated_passages(documents.limit(0)).isEmpty()
