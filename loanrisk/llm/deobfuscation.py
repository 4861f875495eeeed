"""Transducers that deobfuscate text while tracking each character's source offsets."""

import html
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np

# The digits 0 to 9 as words in English, Spanish, French and German.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_BY_NAME["oh"] = "0"
# Other words used in spelled-out numbers.
_SIGN_BY_NAME = {"plus": "+", "dash": "-", "hyphen": "-"}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

# Cyrillic and Greek letters, dashes and full stops that look like ASCII but NFKC does not map to it.
_HOMOGLYPHS = (
    dict(zip("АВЕКМНОРСТХЅІЈаеорсухѕіјһԁ", "ABEKMHOPCTXSIJaeopcyxsijhd"))
    | dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu"))
    | dict.fromkeys("‐‑‒–—−", "-")
    | dict.fromkeys("。｡", ".")
)

_OPENING, _CLOSING = r"[\[({<]", r"[\])}>]"
_AT_WORD = "at|ät|arroba|arobase"
_DOT_WORD = "dot|punto|punkt"
_ESCAPE_PATTERN = (
    r"&#[0-9]{1,7};|&#x[0-9a-f]{1,6};|&(?:commat|period|plus|nbsp);|%(?:40|2[bde])"
)

_SPELLED_DIGIT_PATTERN = rf"(?:(?:double|triple) )?(?:{'|'.join(_DIGIT_BY_NAME)})"
_DIGIT_PATTERN = rf"\b(?:{_SPELLED_DIGIT_PATTERN}|[0-9]+)\b"
_DASH_PATTERN = " (?:dash|hyphen) "

_DOMAIN_LABEL_PATTERN = r"[a-z0-9-]{1,63}"
_BRACKETED_AT_PATTERN = rf" ?{_OPENING} ?(?:{_AT_WORD}|@) ?{_CLOSING} ?"
_OBFUSCATED_DOT_PATTERN = (
    rf" ?{_OPENING} ?(?:{_DOT_WORD}|point|\.) ?{_CLOSING} ?|[ _-](?:{_DOT_WORD})[ _-]"
)
_DETERMINER_PATTERN = (
    "(?:an?|the|this|that|each|every|one|some|any|my|your|his|her|its|our|their) "
)
# A plain "at" is a common word, so treat it as @ only if the following domain is also obfuscated.
_PLAIN_AT_PATTERN = rf"[ _-]at[ _-](?!{_DETERMINER_PATTERN})(?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,8}}{_DOMAIN_LABEL_PATTERN}(?:{_OBFUSCATED_DOT_PATTERN})[a-z])"
# These forms are distinctive enough to treat as @ before any domain.
_EXPLICIT_AT_PATTERN = (
    r"(?: (?:@|arroba|arobase) |(?-i:(?<=[a-z0-9])[ _-]AT[ _-](?=[a-z])))"
    rf"(?=(?:{_DOMAIN_LABEL_PATTERN}(?:\.|{_OBFUSCATED_DOT_PATTERN})){{1,8}}[a-z]{{2}})"
)

# RE2-compatible prefilter: ``normalise`` can only introduce a digit or an @ in text that matches.
OBFUSCATION_HINT_PATTERN = (
    rf"[^\x00-\x7fÀ-ÿ]|(?i:{_ESCAPE_PATTERN}|{_BRACKETED_AT_PATTERN}|{_OBFUSCATED_DOT_PATTERN}| arroba | arobase "
    rf"|(?:{_SPELLED_DIGIT_PATTERN}(?:[ ().-]+|{_DASH_PATTERN})){{2}}{_SPELLED_DIGIT_PATTERN})|[ _-]AT[ _-]"
)


class MappedText(NamedTuple):
    """Text with source offsets: character ``i`` maps to ``source[starts[i]:ends[i]]``."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the text back to its source offsets."""
        return int(self.starts[start]), int(self.ends[end - 1])


class Transducer(NamedTuple):
    """Replaces the matches of a pattern, optionally only ``within`` the matches of another."""

    pattern: re.Pattern
    replace: Callable[[str], str]
    within: re.Pattern | None = None

    def apply(self, mapped: MappedText) -> MappedText:
        """Rewrite the text, mapping each replacement character to the entire span it replaces."""
        text, parts, cursor = mapped.text, [], 0
        search_spans = (
            [m.span() for m in self.within.finditer(text)]
            if self.within
            else [(0, len(text))]
        )
        for match in (
            match
            for span in search_spans
            for match in self.pattern.finditer(text, *span)
        ):
            (start, end), replacement = match.span(), self.replace(match[0])
            if replacement != match[0]:
                parts.append([field[cursor:start] for field in mapped])
                source_span = mapped.source_span(start, end)
                parts.append(
                    [
                        replacement,
                        *(np.full(len(replacement), offset) for offset in source_span),
                    ]
                )
                cursor = end
        if not parts:
            return mapped
        texts, starts, ends = zip(*parts, [field[cursor:] for field in mapped])
        return MappedText("".join(texts), np.concatenate(starts), np.concatenate(ends))


def normalise_characters(text: str) -> MappedText:
    """Replace each character with its ``plain_form`` and build the initial offset mapping."""
    starts = np.arange(len(text))
    if not text.isascii():
        replacements = list(map(plain_form, text))
        text = "".join(replacements)
        starts = np.repeat(starts, list(map(len, replacements)))
    return MappedText(text, starts, starts + 1)


@lru_cache(maxsize=1 << 16)
def plain_form(character: str) -> str:
    """Convert a character to its ASCII equivalent, if any. Invisible characters are removed."""
    if character in _HOMOGLYPHS:
        return _HOMOGLYPHS[character]
    if character.isdecimal():
        return str(int(character))
    if unicodedata.category(character) == "Cf":
        return ""
    normalised = unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else character


def _unescape(escape: str) -> str:
    return "".join(map(plain_form, html.unescape(unquote(escape))))


def _spelled_to_digits(phrase: str) -> str:
    repeat_word, _, name = phrase.strip(" -").lower().rpartition(" ")
    return (
        _SIGN_BY_NAME.get(name) or _DIGIT_BY_NAME.get(name, name)
    ) * _REPEAT_COUNTS.get(repeat_word, 1)


def _compile_ignore_case(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.IGNORECASE)


_TRANSDUCERS = (
    Transducer(_compile_ignore_case(_ESCAPE_PATTERN), _unescape),
    # Collapse email addresses written with a space after every character.
    Transducer(
        _compile_ignore_case(" "),
        lambda _: "",
        within=_compile_ignore_case(r"(?<!\S)(?:[\w.+-] ){1,64}@(?: [\w.-](?!\w)){4,}"),
    ),
    Transducer(
        _compile_ignore_case(
            rf"{_BRACKETED_AT_PATTERN}|{_PLAIN_AT_PATTERN}|{_EXPLICIT_AT_PATTERN}"
        ),
        lambda _: "@",
    ),
    Transducer(
        _compile_ignore_case(rf"(?<=\w)(?:{_OBFUSCATED_DOT_PATTERN})(?=\w)"),
        lambda _: ".",
    ),
    # Require at least three consecutive digits, because "one" and "un" are also ordinary words.
    Transducer(
        _compile_ignore_case(
            rf"plus |{_DASH_PATTERN}|\b{_SPELLED_DIGIT_PATTERN}\b(?:[ -](?={_SPELLED_DIGIT_PATTERN}\b))?"
        ),
        _spelled_to_digits,
        within=_compile_ignore_case(
            rf"(?:\bplus )?{_DIGIT_PATTERN}(?:(?:{_DASH_PATTERN}|[ ().-]{{1,2}}){_DIGIT_PATTERN}){{2,}}"
        ),
    ),
)


def normalise(text: str) -> MappedText:
    """Normalise homoglyphs, invisible characters, escapes, and spelled-out "at", "dot" and digits."""
    mapped = normalise_characters(text)
    for transducer in _TRANSDUCERS:
        mapped = transducer.apply(mapped)
    return mapped
