"""Jaccard similarity threshold and pruning bounds for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanrisk.llm.words import Words


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their ``width``-word shingles reaches ``percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by
    their 64-bit hashes. The check uses integer arithmetic, so pairs exactly at the threshold match.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted shingle hashes, and the per-text offsets."""
        return Words(pc.ascii_lower(texts.fill_null(""))).shingle_sets(self.width)

    def is_reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also a matching set's minimum size."""
        return -(-size * self.percent // 100)

    def may_link(
        self, size: np.ndarray, other_size: np.ndarray, hamming_distance: np.ndarray
    ) -> np.ndarray:
        """Return whether two sets can match, given their sizes and their bitmaps' Hamming distance.

        Each differing bit implies a shingle in only one set, giving an upper bound on the overlap.
        """
        max_overlap = np.minimum(
            (size + other_size - hamming_distance) // 2, np.minimum(size, other_size)
        )
        return self.is_reached(max_overlap, size + other_size)


def build_bitmap_signatures(
    shingles: np.ndarray, set_indices: np.ndarray, n_sets: int, n_lanes: int
) -> np.ndarray:
    """Build a signature of ``n_lanes * 64`` bits per set, in which each shingle flips one bit."""
    bit_indices = (shingles % (64 * n_lanes)).astype(np.int64)
    signatures = np.zeros(n_sets * n_lanes, np.uint64)
    np.bitwise_xor.at(
        signatures,
        set_indices * n_lanes + (bit_indices >> 6),
        np.uint64(1) << (shingles & 63),
    )
    return signatures.reshape(n_sets, n_lanes)
