"""Batch text encoding with a ``tokenizers`` file, encoding each distinct word only once.

Texts are split at existing tokenizer boundaries, so concatenating the token ids of the pieces gives
the ids of the whole text. This keeps long texts within the tokenizer's limits, and since most
pieces are words already cached on the worker, only a few percent of a corpus reach the tokenizer.
"""

import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanrisk.llm.arrays import from_binary, lengths_to_offsets, to_binary
from loanrisk.llm.frames import batch_by_bytes
from loanrisk.llm.words import is_space

# Every batch scans the whole cache, so it takes a few megabytes of text to amortise the lookup.
ENCODING_BATCH_BYTES = 4 << 20

_LIBRARY_BATCH_BYTES = 8 << 10
_MEMORY_BYTES = 20 << 20

# Lookup table for non-ASCII whitespace, indexed by the last two bytes of its UTF-8 encoding.
_UNICODE_SPACES = [chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()]
_IS_UNICODE_SPACE_SUFFIX = np.zeros((256, 256), bool)
_IS_UNICODE_SPACE_SUFFIX[
    tuple(zip(*(space.encode()[-2:] for space in _UNICODE_SPACES)))
] = True

_PROBE_TEXT = "It's a test, i.e. of  the\tend.\n\nIn 1,234.50 é\xa0 \n (x)!\r\n  中文。 ΟΔΟΣ.Α a.b.c ,"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialised with each task so executors do not need the file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    @cached_property
    def _highest_id(self) -> int:
        return max(Tokenizer.from_str(self.definition).get_vocab().values())

    def id_type(self, end_id: int = 0) -> np.dtype:
        """Return the narrowest little-endian unsigned dtype that fits all ids and ``end_id``."""
        return np.dtype("<u2" if max(self._highest_id, end_id) < 1 << 16 else "<u4")

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        ids, piece_indices, offsets = _get_encoder(self.definition).encode(texts)
        return np.diff(
            lengths_to_offsets(pc.list_value_length(ids).to_numpy()[piece_indices])[
                offsets
            ]
        )

    def ids(
        self, texts: pa.Array, end_id: int, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, piece_indices, offsets = _get_encoder(self.definition).encode(texts)
        ordered_ids = ids.take(piece_indices)
        offsets = ordered_ids.offsets.to_numpy()[offsets].astype(np.int64)
        flat_ids = np.insert(
            ordered_ids.values.to_numpy().astype(dtype), offsets[1:], end_id
        )
        return flat_ids, offsets + np.arange(len(offsets))


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark piece boundaries: the start of a whitespace run, and ``,`` or ``.`` after a letter."""
    is_split = np.zeros(len(data), bool)
    is_whitespace = is_space(data)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punct = (data == ord(",")) | (data == ord("."))
    is_split[1:] = (is_whitespace[1:] & (data[:-1] > 0x20)) | (
        is_punct[1:] & is_letter[:-1]
    )
    after_multibyte = np.flatnonzero(is_split[1:] & (data[:-1] >= 0x80)) + 1
    is_split[after_multibyte] = ~_IS_UNICODE_SPACE_SUFFIX[
        data[after_multibyte - 2], data[after_multibyte - 1]
    ]
    return is_split


class _CachingEncoder:
    """A per-worker tokenizer with a size-bounded cache of encoded pieces."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = pa.array([], pa.string())
        self.known_ids = self._through_library(self.known)
        self.may_cut = self._cutting_changes_nothing()

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token id lists, each piece's index into them, and each text's piece offset."""
        pieces, offsets = _split_texts(texts, self.may_cut)
        pieces = pieces.dictionary_encode()
        matches = pc.index_in(self.known, pieces.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces.dictionary), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = pieces.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self.known_ids, self._through_library(cache_misses)])
        self.known, self.known_ids = pa.concat_arrays([self.known, cache_misses]), ids
        # Evict the newest entries first, since the earliest pieces are most likely to be frequent.
        while self.known.nbytes + self.known_ids.nbytes > _MEMORY_BYTES:
            n_retained = len(self.known) * 3 // 4
            self.known, self.known_ids = (
                self.known[:n_retained],
                self.known_ids[:n_retained],
            )
        return ids, cache_indices[pieces.indices.to_numpy()], offsets

    def _through_library(self, texts: pa.Array) -> pa.ListArray:
        arrow_type, chunks = pa.list_(pa.uint32()), []
        for batch_slice in batch_by_bytes(texts, _LIBRARY_BATCH_BYTES):
            batch = texts[batch_slice].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], arrow_type)
            )
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    def _cutting_changes_nothing(self) -> bool:
        """Return False, disabling splits, if the tokenizer merges across words or adds a prefix."""
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE_TEXT + "".join(f"a  {token}  b{token}." for token in added_tokens)]
        )
        pieces, _ = _split_texts(probe, True)
        return (
            self._through_library(pieces).flatten()
            == self._through_library(probe).flatten()
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _split_texts(
    texts: pa.Array, split_within_texts: bool
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = from_binary(texts.fill_null(""))
    starts = np.append(find_safe_split_points(data) & split_within_texts, True)
    starts[offsets] = True
    starts = np.flatnonzero(starts)
    return to_binary(data, starts, pa.string()), np.searchsorted(starts, offsets)
