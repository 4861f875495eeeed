"""Document packing into fixed-length token sequences, keeping similar documents adjacent.

Each document's hashed bag of tokens is projected to a few dimensions, and the documents are sorted
by their position on a Hilbert curve through that space. Their token ids are concatenated in that
order and split into sequences, so only the last sequence needs padding.

Texts are encoded once. Only keys and lengths are sorted; offsets are joined back to the token ids.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import mix64, row_indices, run_start_mask, to_binary
from loanrisk.llm.encoding import ENCODING_BATCH_BYTES, Vocabulary
from loanrisk.llm.frames import make_text_udf
from loanrisk.llm.hilbert import hilbert_keys
from loanrisk.operators.ordered import sort_within_groups
from loanrisk.operators.scaling import broadcast_if_small
from loanrisk.session import checkpoint_to_parquet

_KEY_BITS = 60
# With this slope the logistic function is within 0.01 of the standard normal CDF.
_NORMAL_SLOPE = 1.702


@dataclass(frozen=True)
class Packing:
    """Document pieces and their positions in the packed sequences.

    Each piece holds ``length`` of the ``doc_tokens`` token ids of ``doc_id``, beginning at
    ``start`` and stored as ``dtype`` values in the binary column ``ids``. It is placed at
    ``offset`` in sequence ``sequence_id``.
    """

    pieces: DataFrame
    sequence_length: int
    dtype: np.dtype

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each sequence's padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
        parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        )
        token_ids = F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        padding = F.lit(np.array(pad_id, self.dtype).tobytes())
        return (
            self.pieces.groupBy("sequence_id")
            .agg(parts.alias("parts"))
            .select(
                "sequence_id",
                F.rpad(
                    token_ids, self.sequence_length * self.dtype.itemsize, padding
                ).alias("ids"),
                F.col("parts.doc_id").alias("doc_ids"),
                F.col("parts.length").alias("lengths"),
            )
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 5,
) -> Packing:
    """Pack documents (``doc_id``, ``text``) in Hilbert curve order, each followed by ``end_id``.

    A null or empty text yields only ``end_id``. Every row is packed, including those with duplicate
    or null ids. Ties in curve position are broken by ``doc_id``. Empty input produces no pieces.
    """
    dtype = vocabulary.id_type(end_id)
    encode_udf = make_text_udf(
        partial(_encode_with_curve_position, vocabulary, end_id, dtype, dimensions),
        "struct<ids: binary, doc_tokens: long, position: long>",
        ENCODING_BATCH_BYTES,
    )
    encoded = docs.select("doc_id", encode_udf("text").alias("encoded")).select(
        "doc_id", "encoded.*", F.monotonically_increasing_id().alias("row_id")
    )
    encoded = checkpoint_to_parquet(encoded, "encoded-documents")
    end_offsets = (
        sort_within_groups(encoded.drop("ids"), ["position", "doc_id", "row_id"])
        .running_sum("end", F.col("doc_tokens"))
        .frame()
    )
    docs_with_offsets = encoded.join(
        broadcast_if_small(end_offsets.select("row_id", "end")), "row_id"
    )
    return Packing(
        _split_into_pieces(docs_with_offsets, sequence_length, dtype.itemsize),
        sequence_length,
        dtype,
    )


def _split_into_pieces(
    docs_with_offsets: DataFrame, sequence_length: int, bytes_per_id: int
) -> DataFrame:
    """Split each document into one piece per sequence that its token range overlaps."""
    doc_end = F.col("end")
    doc_start = doc_end - F.col("doc_tokens")

    def get_sequence_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(sequence_length))

    def build_piece(all_ids: Column, sequence_id: Column) -> Column:
        piece_start = F.greatest(doc_start, sequence_id * sequence_length)
        length = F.least(doc_end, (sequence_id + 1) * sequence_length) - piece_start
        ids = F.substring(
            all_ids, (piece_start - doc_start) * bytes_per_id + 1, length * bytes_per_id
        )
        return F.struct(
            (piece_start - doc_start).alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_id * sequence_length).alias("offset"),
        )

    sequence_ids = F.sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
    # Bind the ids to a lambda argument so they are read once instead of copied for every piece.
    pieces = F.transform(
        F.array("ids"), lambda ids: F.transform(sequence_ids, partial(build_piece, ids))
    )[0]
    return docs_with_offsets.select("doc_id", "doc_tokens", F.inline(pieces))


def _encode_with_curve_position(
    vocabulary: Vocabulary,
    end_id: int,
    dtype: np.dtype,
    dimensions: int,
    texts: pa.Array,
) -> pa.StructArray:
    ids, offsets = vocabulary.ids(texts, end_id, dtype)
    lengths = np.diff(offsets)
    bits = min(_KEY_BITS // dimensions, 30)
    unit_coords = 0.5 + 0.5 * np.tanh(
        _NORMAL_SLOPE / 2 * _random_projection(ids, lengths, dimensions)
    )
    position = hilbert_keys(unit_coords * ((1 << bits) - 1), bits)
    columns = [to_binary(ids, offsets), lengths, position]
    return pa.StructArray.from_arrays(columns, ["ids", "doc_tokens", "position"])


def _random_projection(
    ids: np.ndarray, lengths: np.ndarray, dimensions: int
) -> np.ndarray:
    """Multiply each document's unit vector of square-rooted token counts by a random sign matrix.

    The signs are bits of the token's hash, so the coordinates are roughly standard normal.
    """
    pairs = np.sort(row_indices(lengths) << 32 | ids)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    sqrt_counts = np.sqrt(np.diff(run_starts, append=len(pairs)))
    doc_indices = pairs[run_starts] >> 32
    hashes = mix64(pairs[run_starts] & 0xFFFFFFFF)
    signed_weights = (
        np.where(hashes >> axis & 1, sqrt_counts, -sqrt_counts)
        for axis in range(dimensions)
    )
    sums = np.column_stack(
        [np.bincount(doc_indices, weights) for weights in signed_weights]
    )
    return sums / np.sqrt(lengths)[:, None]
