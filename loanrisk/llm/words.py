"""Hashed words and word n-grams of a batch of texts, computed on their UTF-8 bytes."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanrisk.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    run_start_mask,
)

# Translation table that makes ``Words`` treat ASCII punctuation as a word delimiter.
ASCII_PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """A batch of non-null texts tokenized on ASCII whitespace, stored in flat arrays.

    The optional 256-byte ``translation`` table is applied before tokenizing.
    """

    def __init__(self, texts: pa.Array, translation: bytes | None = None):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        self.data, self.byte_offsets = from_binary(terminated_texts)
        if translation:
            self.data = np.frombuffer(
                self.data.tobytes().translate(translation), np.uint8
            )
        boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.hashes = _hash_spans(self.data, self.starts, self.lengths)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return row_indices(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes per text selected by a mask over ``data``. Each text ends in a newline."""
        return np.add.reduceat(mask, self.byte_offsets[:-1], dtype=np.int32)

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-shift] += self.hashes[shift:] * (
                self.remaining[:-shift] > shift
            )
        return mix64(ngram_hashes)

    def shingle_sets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct n-gram hashes in ascending order, with per-text offsets.

        A text with fewer than ``n`` words has one shingle, and a text without words has none.
        """
        starts_shingle = (self.remaining >= n) | run_start_mask(self.text_of)
        return self._sets(self.grams(n)[starts_shingle], self.text_of[starts_shingle])

    def spelling_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 8-byte word prefixes as integers, with per-text offsets.

        The encoding is big-endian, so words that share a stem form a contiguous range.
        """
        prefixes = (
            _uint64_windows(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        return self._sets(prefixes.byteswap(), self.text_of)

    def repeated(self, n: int) -> np.ndarray:
        """Count the words in each text that are covered by an n-gram repeated within that text."""
        starts = np.flatnonzero(self.remaining >= n)
        keys = self.grams(n)[starts] + self.text_of[starts].astype(np.uint64)
        order = np.argsort(keys)
        duplicate_idx = np.flatnonzero(~run_start_mask(keys[order]))
        starts = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
        covered = np.zeros(len(self.hashes), bool)
        for shift in range(n):
            covered[starts + shift] = True
        return np.bincount(self.text_of[covered], minlength=len(self.counts))

    def _sets(
        self, values: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for start, end in pairwise(self._offsets_by_text(text_idx).tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values) | run_start_mask(text_idx)
        return values[is_first], self._offsets_by_text(text_idx[is_first])

    def _offsets_by_text(self, text_idx: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(np.bincount(text_idx, minlength=len(self.counts)))


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each byte offset as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans to 64 bits by summing their 8-byte lanes, each mixed with its position."""
    lanes = _uint64_windows(data)
    first_lanes = lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_lanes + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_lanes)
    lane_offsets = 8 + 8 * positions_in_row(n_extra_lanes)
    extra_lanes = (
        lanes[starts[span_idx] + lane_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - lane_offsets, 8)]
    )
    np.add.at(
        hashes, span_idx, mix64(mix64(extra_lanes) + lane_offsets.astype(np.uint64))
    )
    return hashes
