"""Text and metadata feature views used to train the document quality classifiers.

Each view holds a short dense ``vector`` of document-level features and the document's distinct
``terms`` as sorted 64-bit integers: words for the text view, hashed values for the metadata view.
A model uses the vector plus its *markers*, the terms and word stems that discriminate between its
labels. This lets a few words determine the class of a long text, regardless of inflection.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanrisk.llm.arrays import (
    from_binary,
    row_indices,
    positions_in_row,
    run_start_mask,
    to_binary,
)
from loanrisk.llm.words import ASCII_PUNCTUATION_TO_SPACES, Words

VIEWS = ("text", "metadata")
VIEW_TYPE = "struct<vector: binary, terms: binary>"

_CANDIDATES, _MARKERS = 1_024, 128
_COUNTING_PARTS, _BLOCK_ROWS = 13, 2_048
# Two markers are redundant if the documents they match differ by at most this fraction.
_REDUNDANCY_THRESHOLD = 0.2
# Suffix bit masks for a whole word (no suffix) and for stems of seven down to four bytes.
_SUFFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(5)], np.uint64)
_WORD_BUCKETS = 64
# Each categorical value is hashed into several buckets, which makes full collisions rare.
_CATEGORY_BUCKETS, _MARKS_PER_VALUE = 128, 3
_SIZE_OCTAVES = 20

# ASCII character classes whose frequencies are used as text features. All other bytes are class 0.
_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_BY_BYTE = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHARACTER_CLASSES, 1):
    _CLASS_BY_BYTE[list(_members)] = _number


def text_view(texts: pa.Array) -> pa.Array:
    """Build the text view from word, character class and repetition features."""
    words = Words(texts)
    terms, offsets = Words(
        pc.utf8_lower(texts), ASCII_PUNCTUATION_TO_SPACES
    ).spelling_sets()
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.byte_offsets)
    bucket = (words.hashes % _WORD_BUCKETS).astype(np.int64)
    class_freqs = _bucket_frequencies(
        row_indices(n_bytes),
        _CLASS_BY_BYTE.take(words.data),
        n_bytes,
        _CLASS_BY_BYTE.max() + 1,
    )
    features = [
        np.sqrt(_bucket_frequencies(words.text_of, bucket, n_words, _WORD_BUCKETS)),
        np.sqrt(class_freqs),
        np.minimum(np.diff(offsets) / n_words, 1),
        words.repeated(3) / n_words,
        np.log(np.minimum(n_bytes / n_words, 50)),
        np.log(n_words) / 4,
    ]
    return _to_view(np.column_stack(features), terms, offsets)


def metadata_view(size: pa.Array, *categories: pa.Array) -> pa.Array:
    """Build the metadata view from each page's size and categorical fields."""
    rows = np.arange(len(size))
    vectors = np.zeros((len(size), _CATEGORY_BUCKETS + _SIZE_OCTAVES + 1))
    terms = np.zeros((len(size), len(categories)), np.uint64)
    for field_idx, values in enumerate(categories):
        values = values.fill_null("").dictionary_encode()
        distinct = values.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.array(
            [xxhash.xxh32_intdigest(value, field_idx) for value in distinct]
        )
        terms[:, field_idx] = hashes = hashes[values.indices.to_numpy()]
        for _ in range(_MARKS_PER_VALUE):
            hashes, bucket = np.divmod(hashes, _CATEGORY_BUCKETS)
            vectors[rows, bucket] += _MARKS_PER_VALUE**-0.5
    log2_size = np.log2(pc.max_element_wise(size.fill_null(0), 1).to_numpy()).astype(
        np.int64
    )
    vectors[rows, _CATEGORY_BUCKETS + np.minimum(log2_size, _SIZE_OCTAVES)] = 1
    offsets = np.arange(len(size) + 1) * len(categories)
    return _to_view(vectors, np.sort(terms << 32).ravel(), offsets)


def build_feature_matrix(view: pa.StructArray, markers: np.ndarray) -> np.ndarray:
    """Append log-scaled marker counts to each document's vector. ``view`` must not be empty."""
    vectors = from_binary(view.field("vector"), np.float16)[0].reshape(len(view), -1)
    log_counts = [np.log2(1 + counts) for counts in _count_marker_terms(view, markers)]
    return np.hstack([vectors, np.vstack(log_counts)])


def select_markers(view: pa.StructArray, labels: np.ndarray) -> np.ndarray:
    """Select the stems most predictive of the label by G-test, as inclusive term ranges.

    To correct for multiple testing, a stem must beat the best score expected from the same number
    of uninformative stems. Among stems that match nearly the same documents only one is kept, so
    the words of a heavily duplicated text cannot dominate the selection.
    """
    terms, offsets = from_binary(view.field("terms"), np.uint64)
    scored_stems = []
    # Words with the same stem share their first bytes, so prefix partitions can be counted separately.
    partition_ids = terms.view(np.uint32)[1::2] % _COUNTING_PARTS
    for partition_id in range(_COUNTING_PARTS):
        term_idx = np.flatnonzero(partition_ids == partition_id)
        doc_idx = np.searchsorted(offsets, term_idx, "right") - 1
        scored_stems += [
            _find_informative_stems(terms[term_idx], doc_idx, labels, mask)
            for mask in _SUFFIX_MASKS
        ]
    candidates, gains = map(np.concatenate, zip(*scored_stems))
    return _drop_redundant_markers(
        view, candidates[np.argsort(-gains, kind="stable")[:_CANDIDATES]]
    )


def _find_informative_stems(
    terms: np.ndarray, doc_idx: np.ndarray, labels: np.ndarray, suffix_mask: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term ranges and log-likelihood gains of the informative stems of one length."""
    # A stem's range excludes the bare stem, which is often a different word.
    stems = terms & ~suffix_mask | (terms & suffix_mask > 0)
    is_first = (run_start_mask(stems) | run_start_mask(doc_idx)) & (
        (stems & suffix_mask > 0) | (suffix_mask == 0)
    )
    unique_stems, doc_freq = np.unique(stems[is_first], return_counts=True)
    pos_stems = np.sort(stems[is_first & (labels[doc_idx] == 1)])
    pos_freq = np.searchsorted(pos_stems, unique_stems, "right") - np.searchsorted(
        pos_stems, unique_stems
    )
    n_pos, n_docs = labels.sum(), len(labels)
    split_loglik = _log_likelihood(pos_freq, doc_freq) + _log_likelihood(
        n_pos - pos_freq, n_docs - doc_freq
    )
    gain = split_loglik - _log_likelihood(n_pos, n_docs)
    is_informative = gain > np.log(_COUNTING_PARTS * len(unique_stems) + 1)
    return (
        np.column_stack([unique_stems, unique_stems | suffix_mask])[is_informative],
        gain[is_informative],
    )


def _drop_redundant_markers(view: pa.StructArray, candidates: np.ndarray) -> np.ndarray:
    """Greedily select up to ``_MARKERS`` candidates in order, skipping redundant ones.

    A candidate is redundant if a selected marker contains its range or matches nearly the same
    documents.
    """
    doc_bitmaps = np.hstack(
        [
            np.packbits(counts.T > 0, axis=1)
            for counts in _count_marker_terms(view, candidates)
        ]
    )
    selected = []
    for index, bitmap in enumerate(doc_bitmaps):
        (low, high), (lows, highs) = candidates[index], candidates[selected].T
        hamming_distances = np.bitwise_count(doc_bitmaps[selected] ^ bitmap).sum(axis=1)
        is_similar = (
            hamming_distances <= _REDUNDANCY_THRESHOLD * np.bitwise_count(bitmap).sum()
        )
        if (
            len(selected) < _MARKERS
            and not (is_similar | (lows <= low) & (high <= highs)).any()
        ):
            selected.append(index)
    return candidates[selected]


def _count_marker_terms(
    view: pa.StructArray, markers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield per-document counts of the terms in each marker's range, one block of rows at a time."""
    for start in range(0, len(view), _BLOCK_ROWS):
        block = view.field("terms").slice(start, _BLOCK_ROWS)
        terms, offsets = from_binary(block, np.uint64)
        term_idx = np.flatnonzero(pc.is_in(terms >> 32, pa.array(markers[:, 0] >> 32)))
        term_idx = term_idx[np.argsort(terms[term_idx])]
        match_starts = np.searchsorted(terms[term_idx], markers[:, 0])
        match_counts = (
            np.searchsorted(terms[term_idx], markers[:, 1], "right") - match_starts
        )
        match_idx = term_idx[
            np.repeat(match_starts, match_counts) + positions_in_row(match_counts)
        ]
        counts = np.zeros((len(block), len(markers)), np.float32)
        np.add.at(
            counts,
            (
                np.searchsorted(offsets, match_idx, "right") - 1,
                row_indices(match_counts),
            ),
            1,
        )
        yield counts


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood at the observed success rate."""
    return sum(
        n * np.log(np.maximum(n, 1) / np.maximum(trials, 1))
        for n in (successes, trials - successes)
    )


def _bucket_frequencies(
    row_idx: np.ndarray, bucket_idx: np.ndarray, totals: np.ndarray, n_buckets: int
) -> np.ndarray:
    counts = np.bincount(
        row_idx * int(n_buckets) + bucket_idx, minlength=len(totals) * int(n_buckets)
    )
    return counts.reshape(len(totals), -1) / totals[:, None]


def _to_view(
    vectors: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> pa.StructArray:
    n_rows, n_features = vectors.shape
    fields = {
        "vector": to_binary(
            vectors.astype(np.float16).ravel(), np.arange(n_rows + 1) * n_features
        ),
        "terms": to_binary(terms, offsets),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
