"""Thresholds that define a repeated passage, and the lower bounds on matches they imply."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class PassageRule:
    """Thresholds and search settings for detecting repeated passages.

    A passage has at least ``min_words`` words, at least a ``min_identity`` fraction of which match
    its source, and no gap longer than ``max_gap`` words. Consecutive seeds in a chain are at most
    ``max_step`` words apart.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 20
    max_step: int = 100

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "min_words must be positive, and min_identity above 0 and at most 1"
            )

    def least_matched(self, n_words: int) -> int:
        """Return the minimum number of matched words in a passage of ``n_words`` words."""
        return math.ceil(round(n_words * self.min_identity, 9))

    def sure_kmers(self, k: int) -> dict[int, int]:
        """Return the minimum number of matching k-mers, keyed by passage length.

        Each substitution, insertion or deletion adds at most one run of matched words. Lengths of
        twice ``min_words`` or more are omitted, as such a passage contains a shorter one with an
        equal or lower edit rate.
        """
        min_matched = {
            n: self.least_matched(n) for n in range(self.min_words, 2 * self.min_words)
        }
        return {
            n: matched - (k - 1) * (n - matched + 1)
            for n, matched in min_matched.items()
        }

    def sure_seeds(self) -> tuple[int, int]:
        """Return the largest k that guarantees a k-mer match, and the minimum match count."""
        k = min(
            math.ceil(matched / (n - matched + 1))
            for n, matched in self.sure_kmers(1).items()
        )
        return k, min(self.sure_kmers(k).values())
