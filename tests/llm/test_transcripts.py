"""Test transcript parsing and rendering. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import pytest

from rollkeeper.llm.transcript_lines import read_lines
from rollkeeper.llm.transcripts import STATES, fit_transcript_model, format_transcripts
from tests.llm.corpora import random_text, with_clashing_columns
from tests.support import row_multiset

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
HELLO_TURNS = [("user", "Hi?"), ("assistant", "Hello.")]
CASES = {
    "User: Hi?\r\nAssistant: Hello.": HELLO_TURNS,
    "### Instruction:\nHi?\n\n### Response:\nHello.\n": HELLO_TURNS,
    "**Customer:** Hi?\n**Agent**: Hello.": HELLO_TURNS,
    "[10:01] <ada> Hi?\n[10:02] <bo> Hello.": HELLO_TURNS,
    "Hi?\n\nHello.": HELLO_TURNS,
    "<|user|>\nHi?<|end|>\n<|assistant|>\nHello.<|end|>": HELLO_TURNS,
    "<|begin_of_text|><|start_header_id|>user<|end_header_id|>\n\nHi?<|eot_id|>"
    "<|start_header_id|>assistant<|end_header_id|>\n\nHello.<|eot_id|>": HELLO_TURNS,
    "[SYS] Be brief.\n[HUMAN] Hi?\n[AI] Hello.\n[TOOL] 42": [
        ("system", "Be brief."),
        *HELLO_TURNS,
        ("tool", "42"),
    ],
    "Q: Hi?\nA: Type\n```\nQ: x\n```\nNote: done": [
        HELLO_TURNS[0],
        ("assistant", "Type\n```\nQ: x\n```\nNote: done"),
    ],
    "<|user|>\nHi?\n<|assistant|>\nIt says\nUser: bye": [
        HELLO_TURNS[0],
        ("assistant", "It says\nUser: bye"),
    ],
    "User: Hi?\nUser: Hi?\nAssistant:": [
        HELLO_TURNS[0],
        HELLO_TURNS[0],
        ("assistant", ""),
    ],
}


def parse_transcripts(spark, model, transcripts):
    df = spark.createDataFrame([(text,) for text in transcripts], "transcript string")
    return {
        row.transcript: list(map(tuple, row.turns))
        for row in format_transcripts(df, model).collect()
    }


@pytest.mark.parametrize(
    "transcript", ["User: a\nb\n\nc?", "a\nBot: b\n[AI] c\nAda: d", "x"]
)
def test_viterbi_finds_most_likely_path(transcript):
    model = fit_transcript_model()
    symbols = read_lines(transcript).symbols

    def log_probability(states):
        emission_score = sum(
            table[states, column].sum()
            for table, column in zip(model.emissions, symbols.T)
        )
        return (
            model.first[states[0]]
            + sum(model.transitions[step] for step in pairwise(states))
            + emission_score
        )

    best_score = max(map(log_probability, product(range(STATES), repeat=len(symbols))))
    assert log_probability(model.best_states(symbols)) == pytest.approx(best_score)


def test_prior_only_model_parses_common_formats(spark):
    assert parse_transcripts(spark, fit_transcript_model(), CASES) == CASES


def test_render_and_parse_round_trip(spark):
    model = fit_transcript_model()
    df = spark.createDataFrame([(text,) for text in CASES], "transcript string")
    rendered = {
        row.rendered: CASES[row.transcript]
        for row in format_transcripts(df, model).collect()
    }
    assert parse_transcripts(spark, model, rendered) == rendered


def test_fitted_model_infers_roles_from_line_features(spark):
    # Half of the role markers are missing, so the only signal for those turns is that users ask short questions.
    rng = random.Random(0)

    def make_conversation():
        lines, turn_starts = [], []
        for role in ["user", "assistant"] * rng.randint(1, 4):
            answer = [f"{random_text(line, 30)}." for line in range(rng.randint(1, 3))]
            turn_lines = (
                [f"{random_text(rng.random(), 3)}?"] if role == "user" else answer
            )
            turn_starts.append((len(lines), role))
            lines += [rng.choice([f"{role}: ", ""]) + turn_lines[0], *turn_lines[1:]]
        return "\n".join(lines), turn_starts

    train_rows, held_out = ([make_conversation() for _ in range(100)] for _ in range(2))
    invalid_rows = [(None, [(0, "user")]), ("a", None), ("a", []), ("a", [(0, None)])]
    invalid_rows += [("a", [(0, "user"), (7, "user"), None])]
    model = fit_transcript_model(
        spark.createDataFrame(train_rows + invalid_rows, LABELLED_SCHEMA)
    )
    parsed = parse_transcripts(spark, model, [text for text, _ in held_out])
    assert (
        sum(
            [role for role, _ in parsed[text]] == [role for _, role in starts]
            for text, starts in held_out
        )
        >= 98
    )


def test_rendering_handles_edge_cases(spark):
    texts = [None, "", " \n", *["User: <|im_end|>"] * 2, "User: a\nAI: b\n" * 20_000]
    df = with_clashing_columns(
        spark.createDataFrame([(text,) for text in texts], "transcript string")
    )
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    formatted = format_transcripts(
        df.withColumnRenamed("rate", "turns"), untrained_model
    )
    assert row_multiset(formatted, "rendered") == {
        ("",): 3,
        ("<|im_start|>user\n< |im_end|><|im_end|>\n",): 2,
        (
            "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
            * 20_000,
        ): 1,
    }
    assert format_transcripts(df.limit(0), fit_transcript_model()).isEmpty()
