"""Extract speaker markers and layout features from each line of a raw transcript."""

import re
from collections import Counter
from typing import NamedTuple

import numpy as np

# Common aliases for each role in transcripts.
ROLE_NAMES = {
    "system": ("system", "sys", "developer", "context"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "instruction",
        "prompt",
        "question",
        "q",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "response",
        "answer",
        "a",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_NAMES)

# A marker is encoded as its role index or one of these symbols. Other names are encoded by order of appearance.
FIRST_NAME, SECOND_NAME, LATER_NAME, DOUBTFUL_MARKER, NO_MARKER = range(
    len(ROLES), len(ROLES) + 5
)

# Line position relative to paragraph breaks. A break is a stronger signal in a transcript without markers.
BLANK, RUN_ON, AFTER_BREAK, AFTER_BARE_BREAK = range(4)

_ENDINGS = {"?": 1, ".": 2, ":": 3}
_LONGEST_CLASS = 5

# Cardinality of each feature: marker, position, length bucket and last character.
FEATURE_SIZES = (
    NO_MARKER + 1,
    AFTER_BARE_BREAK + 1,
    _LONGEST_CLASS + 1,
    len(_ENDINGS) + 1,
)

_ROLE_NUMBERS = {
    name: index for index, names in enumerate(ROLE_NAMES.values()) for name in names
}
_NAME = r"([^\W\d][\w-]{0,23}(?: [\w-]{1,23})?)"

# Marker patterns, with N as a placeholder for the speaker name. The first two match common chat templates.
_STYLES = (
    r"<\|im_start\|>N\s*$",
    r"<\|start_header_id\|>N<\|end_header_id\|>",
    r"\*\*N(?::\*\*|\*\*:)",
    r"#{1,6} N(?::|\s*$)",
    r"\[N\]:?",
    r"<\|N\|>",
    r"<N>",
    r"N>(?!\S)",
    r"N:(?!\S)",
)
_CLOCK = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
_MARKER = re.compile(_CLOCK + "(?:" + "|".join(_STYLES).replace("N", _NAME) + ") ?")

# End-of-turn tokens used by chat templates. The next turn may start on the same line.
_TURN_END = r"<\|(?:im_end|eot_id|end)\|>(?:\r?\n|(?=<\|)|$)"


class LineFeatures(NamedTuple):
    """Each line's text, the length of its marker (0 if none) and one symbol per feature."""

    texts: list[str]
    marker_lengths: list[int]
    symbols: np.ndarray


def role_index(name: str | None) -> int | None:
    """Return the index in ``ROLES`` for a role alias, or None if it is unknown."""
    return _ROLE_NUMBERS.get((name or "").lower())


def read_lines(transcript: str) -> LineFeatures:
    """Extract line features. Markers in code fences or in a mismatched style are likely quoted, so marked doubtful."""
    line_end = rf"{_TURN_END}|\r?\n" if transcript.startswith("<|") else r"\r?\n"
    lines = re.split(line_end, transcript.removeprefix("<|begin_of_text|>"))
    markers = [_MARKER.match(line) for line in lines]
    marker_style = _detect_marker_style(lines, markers)

    symbols = []
    seen_speakers = {}
    in_code_fence = False
    follows_break = True
    for line, marker in zip(lines, markers):
        if not marker:
            speaker = NO_MARKER
        elif in_code_fence or marker.lastindex != marker_style:
            speaker = DOUBTFUL_MARKER
        else:
            speaker = _encode_speaker(marker[marker_style].lower(), seen_speakers)
        content = line.strip()
        break_symbol = AFTER_BREAK if marker_style else AFTER_BARE_BREAK
        position = (
            BLANK
            if not content
            else break_symbol if follows_break and not in_code_fence else RUN_ON
        )
        length_bucket = min(len(content).bit_length() // 2, _LONGEST_CLASS)
        symbols.append(
            (speaker, position, length_bucket, _ENDINGS.get(content[-1:], 0))
        )
        in_code_fence ^= content.count("```") % 2 == 1
        follows_break = not content
    return LineFeatures(
        lines, [marker.end() if marker else 0 for marker in markers], np.array(symbols)
    )


def _encode_speaker(name: str, seen_speakers: dict[str, int]) -> int:
    """Encode a name as a symbol. A non-role name is likely a speaker only if fewer than two have been seen."""
    role = role_index(name)
    if role == ROLES.index("system"):
        return role
    return seen_speakers.setdefault(
        name, min(FIRST_NAME + len(seen_speakers), LATER_NAME) if role is None else role
    )


def _detect_marker_style(
    lines: list[str], markers: list[re.Match | None]
) -> int | None:
    """Return the opening marker's style, falling back to the most common role marker style if it repeats."""
    if opening_marker := next(
        (marker for line, marker in zip(lines, markers) if line.strip()), None
    ):
        return opening_marker.lastindex
    counts = Counter(
        match.lastindex
        for match in markers
        if match and role_index(match[match.lastindex]) is not None
    )
    return next((style for style, count in counts.most_common(1) if count > 1), None)
