"""Count tokens without a shuffle and without transferring token ids out of the Python worker."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.encoding import ENCODING_BATCH_BYTES, Vocabulary
from loanrisk.llm.frames import make_text_udf, unwrap_rows, wrap_rows


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``, adding no special tokens.

    An Arrow UDF rebatches the texts by byte size, splits them at safe boundaries (see
    ``encoding``), encodes the chunks in batches and returns only the lengths. Null text is treated
    as empty. Rows are processed independently, including duplicates and rows without an id.
    """
    token_count_udf = make_text_udf(
        lambda texts: pa.array(vocabulary.lengths(texts)), "long", ENCODING_BATCH_BYTES
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return unwrap_rows(
        wrap_rows(docs, n_bytes=n_bytes, n_tokens=token_count_udf("text")),
        "n_bytes",
        "n_tokens",
    )
