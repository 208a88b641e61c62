"""Parse raw chat transcripts into canonical turns using a line-level hidden Markov model (HMM).

A line's hidden state encodes its role and whether it starts or continues a turn. The features in
``transcript_lines`` are conditionally independent given the state. Viterbi decoding scores each role marker in the
context of the whole conversation, so it ignores quoted markers and infers roles where markers are missing or are
only speaker names.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    make_valid_utf8,
    replace,
    transform,
)

from rollkeeper.llm.batches import map_texts
from rollkeeper.llm.transcript_lines import (
    AFTER_BARE_BREAK,
    AFTER_BREAK,
    BLANK,
    DOUBTFUL_MARKER,
    FEATURE_SIZES,
    FIRST_NAME,
    LATER_NAME,
    NO_MARKER,
    ROLES,
    RUN_ON,
    SECOND_NAME,
    read_lines,
    role_index,
)

# State r starts a turn with role r; state r + len(ROLES) continues it.
STATES = 2 * len(ROLES)

# Column offsets in the count matrix. Each state's row holds its initial, transition and per-feature emission counts.
_SECTIONS = np.cumsum([1, STATES, *FEATURE_SIZES])

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


class TranscriptModel(NamedTuple):
    """HMM parameters: initial-state, transition and per-feature emission log-probabilities."""

    first: np.ndarray
    transitions: np.ndarray
    emissions: list[np.ndarray]

    def best_states(self, symbols: np.ndarray) -> list[int]:
        """Return the most likely state sequence using the Viterbi algorithm. Ties resolve to the lower state index."""
        emission_scores = sum(
            table.T[column] for table, column in zip(self.emissions, symbols.T)
        )
        scores = self.first + emission_scores[0]
        backpointers = np.zeros((len(emission_scores), STATES), np.int8)
        for line in range(1, len(emission_scores)):
            path_scores = scores[:, None] + self.transitions
            backpointers[line], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emission_scores[line],
            )
        states = [int(scores.argmax())]
        for prev_states in backpointers[:0:-1]:
            states.append(int(prev_states[states[-1]]))
        return states[::-1]

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into an array of turns (``role``, ``text``). Null or blank input yields no turns.

        Only role markers, chat template tokens and the whitespace around each turn are removed.
        """
        return map_texts(
            transcript, self._parse_block, "array<struct<role: string, text: string>>"
        )

    def _parse_block(self, transcripts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                list(self._turns(text.decode(errors="replace").strip()))
                for text in transcripts
            ],
            _TURNS_TYPE,
        )

    def _turns(self, transcript: str) -> Iterator[tuple[str, str]]:
        lines = read_lines(transcript)
        states = self.best_states(lines.symbols) if transcript else []
        turn_starts = [line for line, state in enumerate(states) if state < len(ROLES)]
        for start, end in pairwise([*turn_starts, len(states)]):
            yield ROLES[states[start]], "\n".join(lines.texts[start:end])[
                lines.marker_lengths[start] :
            ].strip()


def fit_transcript_model(labelled_df: DataFrame | None = None) -> TranscriptModel:
    """Fit the HMM on all rows of ``transcript`` and ``openings`` (each turn's starting ``line`` and ``role``).

    Line numbers are zero-based. Rows are skipped if their openings don't start at line 0, are out of range or have
    an unknown role. Observed counts are added to a weak prior, which can parse well-marked transcripts on its own.
    """
    counts = _prior_counts()
    if labelled_df is not None:
        examples = labelled_df.select(
            make_valid_utf8("transcript").alias("transcript"), "openings"
        ).dropna()
        partial_counts = examples.mapInArrow(
            _count_states_and_symbols, "cell long, count long"
        )
        for cell, count in partial_counts.groupBy("cell").sum("count").collect():
            counts.flat[cell] += count
    initial, transitions, *emissions = np.split(counts, _SECTIONS[:-1], axis=1)
    return TranscriptModel(
        _log_probabilities(initial.T)[0],
        _log_probabilities(transitions),
        list(map(_log_probabilities, emissions)),
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def _prior_counts() -> np.ndarray:
    """Return pseudocounts that favour accurate markers and alternating speakers, and forbid role changes mid-turn."""
    counts = np.full((STATES, _SECTIONS[-1]), 0.01)
    initial, transitions, markers, positions, *shapes = np.split(
        counts, _SECTIONS[:-1], axis=1
    )
    system, user, assistant, tool = opening_states = np.arange(len(ROLES))
    continuation_states = opening_states + len(ROLES)

    initial[[system, user], 0], initial[continuation_states] = (1, 3), 0
    transitions[:, continuation_states] = 0
    for states in (opening_states, continuation_states):
        transitions[states, continuation_states] = 10
        transitions[states[:, None], opening_states] = 0.3
        transitions[states, [user, assistant, user, assistant]] = 10
    markers[opening_states, opening_states], markers[opening_states, NO_MARKER] = 20, 1
    markers[[user, assistant], [FIRST_NAME, SECOND_NAME]] = 4
    markers[continuation_states[:, None], [LATER_NAME, DOUBTFUL_MARKER, NO_MARKER]] = (
        1,
        2,
        100,
    )
    positions[opening_states[:, None], [RUN_ON, AFTER_BREAK, AFTER_BARE_BREAK]] = 10
    positions[continuation_states[:, None], [BLANK, RUN_ON, AFTER_BREAK]] = 10, 20, 5
    for table in shapes:
        table[:] = 10
    return counts


def _count_states_and_symbols(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((STATES, _SECTIONS[-1]), np.int64)
    for row in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        symbols = read_lines(row["transcript"]).symbols
        role_by_line = {
            opening["line"]: role_index(opening["role"])
            for opening in row["openings"]
            if opening
        }
        if (
            0 not in role_by_line
            or None in role_by_line.values()
            or not role_by_line.keys() <= set(range(len(symbols)))
        ):
            continue
        states = [role_by_line[0]]
        for line in range(1, len(symbols)):
            states.append(role_by_line.get(line, states[-1] % len(ROLES) + len(ROLES)))
        states = np.array(states)
        counts[states[0], 0] += 1
        np.add.at(counts, (states[:-1], _SECTIONS[0] + states[1:]), 1)
        np.add.at(counts, (states[:, None], _SECTIONS[1:-1] + symbols), 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping ``<|`` in the text as ``< |`` to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = replace(turn["text"], lit("<|"), lit("< |"))
        return concat(
            lit("<|im_start|>"), turn["role"], lit("\n"), text, lit("<|im_end|>\n")
        )

    return array_join(transform(turns, render_turn), "")


def format_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add the ``turns`` parsed from ``transcript`` and their ``rendered`` text to each row, without a shuffle.

    Existing columns with these names are overwritten. A null or blank transcript has no turns and renders as an
    empty string. Transcripts are never truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    parsed = transcripts.withColumn("turns", model.parse(col("transcript")))
    return parsed.withColumn("rendered", render_turns(col("turns")))
