"""Match thresholds and seed sampling settings for repeated passage detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class PassageRules:
    """Configuration for repeated passage detection. All lengths are in words.

    A passage is an alignment with at least ``min_matches`` matching words, making up at least ``min_similarity`` of it.
    One seed is sampled per ``window`` positions, so an exact repeat of ``min_matches + window - 1`` words (50 by
    default) is always found. A fuzzy repeat needs either an intact seed of ``seed_words`` words and a qualifying
    passage within ``reach`` of it, or two intact seeds whose first occurrences are in its source.

    A chain is penalized ``gap_cost`` per word skipped in either document, ends at any gap longer than ``max_gap``,
    and is aligned with ``margin`` extra words on each side.
    """

    min_matches: int = 40
    min_similarity: float = 0.8
    seed_words: int = 5
    window: int = 11
    gap_cost: float = 0.05
    max_gap: int = 100
    margin: int = 50

    def __post_init__(self):
        if not 0 < 2 * self.seed_words <= self.min_matches or self.window < 1:
            raise ValueError(
                "A passage must have room for two seeds, and a window for one"
            )
        if not 0.5 <= self.min_similarity <= 1:
            raise ValueError("min_similarity must lie between 0.5 and 1")

    @property
    def seed_lengths(self) -> dict[str, int]:
        """The number of words covered by each of a seed's hashes."""
        return {
            "short": self.seed_words,
            "middle": 2 * self.seed_words,
            "long": self.min_matches,
        }

    @property
    def span(self) -> int:
        """The maximum length of a passage with exactly ``min_matches`` matching words."""
        return int(self.min_matches / self.min_similarity + 1e-9)

    @property
    def reach(self) -> int:
        """The number of context words on each side of a seed used to compare its occurrences."""
        return max(self.margin, self.span - self.seed_words)
