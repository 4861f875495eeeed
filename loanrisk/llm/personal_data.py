"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run twice: on the original text and on the normalised text (see ``deobfuscation``),
whose spans are mapped back to source offsets. A vectorised prefilter selects the lines that could
contain an identifier, so most text never reaches Python's regular expressions. No shuffle is
required.
"""

import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import lengths_to_offsets
from loanrisk.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, normalise
from loanrisk.llm.frames import make_text_udf, unwrap_rows, wrap_rows

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_BATCH_BYTES = 4 << 20

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every identifier contains a digit or an @, either literal or obfuscated.
_PII_HINT_PATTERN = f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"
_LAST_WORD_PATTERN = re.compile(r"[ ().-]{1,2}[^\W\d]+\Z")
_REPEATED_DIGIT_PATTERN = re.compile(r"([0-9])(?:[ -]?\1)+")


class Span(NamedTuple):
    """An identifier's kind, code point offsets, and whether it matches only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the identifiers in each ``text``, ordered by kind (see ``KINDS``) and start.

    Each is a ``Span`` of the source text with an exclusive end. Obfuscated and plain spans may
    overlap. A null text has no spans. Rows are processed independently, including duplicates and
    rows without an id.
    """
    spans_udf = make_text_udf(_build_span_arrays, _SPANS_TYPE, _BATCH_BYTES)
    return unwrap_rows(wrap_rows(docs, spans=spans_udf("text")), "spans")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the spans from ``find_personal_data`` in each ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans merge under the tag of the earliest, then longest, span. Nulls are preserved.
    """
    wrapped_df = wrap_rows(
        docs, redacted=make_text_udf(_redact_texts, "string", _BATCH_BYTES)("text")
    )
    redacted_row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    return unwrap_rows(wrapped_df.withColumn("row", redacted_row))


def find_spans_in_line(line: str) -> list[Span]:
    """Return the identifier spans in a single line. Identifiers never cross line feeds."""
    plain_spans = set(_find_identifiers(line))
    normalised = normalise(line)
    normalised_matches = (
        _find_identifiers(normalised.text) if normalised.text != line else ()
    )
    obfuscated_spans = set()
    for kind, *span in normalised_matches:
        start, end = normalised.source_span(*span)
        # Skip false positives: a single number word after a complete identifier belongs to the
        # sentence, and a repeated number word, as in a table of nulls, is not a card number.
        last_word = _LAST_WORD_PATTERN.search(line, start, end)
        extends_plain_span = (
            last_word and (kind, start, last_word.start()) in plain_spans
        )
        if not extends_plain_span and not _REPEATED_DIGIT_PATTERN.fullmatch(
            normalised.text, *span
        ):
            obfuscated_spans.add((kind, start, end))
    return [
        Span(*span, span not in plain_spans) for span in plain_spans | obfuscated_spans
    ]


def find_spans_in_texts(texts: pa.Array) -> list[list[Span]]:
    """Return the sorted spans for each text. ``texts`` must not contain nulls."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    text_indices = pc.list_parent_indices(split_texts).to_numpy()
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    text_starts = line_starts[
        lengths_to_offsets(pc.list_value_length(split_texts).to_numpy())
    ]
    spans = [[] for _ in range(len(texts))]
    for line_idx in pc.indices_nonzero(
        pc.match_substring_regex(lines, _PII_HINT_PATTERN)
    ).to_pylist():
        offset = int(line_starts[line_idx] - text_starts[text_indices[line_idx]])
        for kind, start, end, is_obfuscated in find_spans_in_line(
            lines[line_idx].as_py()
        ):
            spans[text_indices[line_idx]].append(
                Span(kind, start + offset, end + offset, is_obfuscated)
            )
    return [
        sorted(text_spans, key=lambda span: (KINDS.index(span.kind), span))
        for text_spans in spans
    ]


def _build_span_arrays(texts: pa.Array) -> pa.Array:
    field_types = pa.string(), pa.int32(), pa.int32(), pa.bool_()
    return pa.array(
        find_spans_in_texts(texts), pa.list_(pa.struct(zip(Span._fields, field_types)))
    )


def _redact_texts(texts: pa.Array) -> pa.Array:
    """Redact texts, returning null for unchanged ones to avoid sending them back to the JVM."""
    texts_with_spans = zip(texts, find_spans_in_texts(texts))
    redacted = [
        _redact_spans(text.as_py(), spans) if spans else None
        for text, spans in texts_with_spans
    ]
    return pa.array(redacted, pa.string())


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, finder in _FINDERS.items():
        for start, end in finder(text):
            yield kind, start, end


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain and extend it left, since matching the local part first is quadratic."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()


def _find_valid_matches(
    pattern: re.Pattern, is_valid: Callable, text: str
) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(text) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= sum(character.isdigit() for character in text) <= 15


_FINDERS = {
    "email": _find_emails,
    "ip": partial(_find_valid_matches, _IP_PATTERN, _is_ip),
    "card": partial(_find_valid_matches, _CARD_PATTERN, _is_card),
    "phone": partial(_find_valid_matches, _PHONE_PATTERN, _is_phone),
}
KINDS = tuple(_FINDERS)
