"""Detect rule-validated identifiers and unvalidated candidates in a block of texts, along with their context words.

All patterns are ASCII, so they run directly on the UTF-8 bytes, and all run in linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from prepspark.llm.arrays import list_array, hash_rows, offsets_to_run_ids, struct_array
from prepspark.llm.texts import LETTERS, TextBlock, Words, make_byte_mask

_DIGIT_OR_AT = make_byte_mask(b"0123456789@")
_EMAIL_LOCAL_PART_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
# A candidate identifier: a token containing a digit or an @, plus any trailing digit groups.
_CANDIDATE = re.compile(
    rb"(?<![\w.%+@/-])(?:\((?=[0-9]++\)))?[A-Za-z._%+/-]*+[0-9@][\w.%+@/-]*+(?:(?<=[0-9])\)? ?\(?[0-9][0-9.-]*+)*+"
)
_MIN_CANDIDATE_LENGTH = 6
# The prefix of a credential in code or config: a common credential name followed by an assignment operator.
_CREDENTIAL_NAME = re.compile(
    rb"""(?i)(?:token|secret|password|passwd|(?:api|access|private|secret)[ _-]?key)["']? *[:=] *["']?\Z"""
)
_CREDENTIAL_NAME_BYTES = 32
_MIN_SECRET_LENGTH = 8
SECRET = "secret"
# Maximum gap in bytes between an identifier and a context word.
_CONTEXT_GAP = 6
# Lexical pattern shapes: (number of words, side of the identifier).
_PATTERN_SHAPES = ((1, "before"), (2, "before"), (1, "after"))
PLACEHOLDER = "<>"

_PATTERNS_SCHEMA = "ARRAY<STRUCT<key LONG, cue STRING>>"
MENTIONS_SCHEMA = f"ARRAY<STRUCT<kind STRING, start LONG, end LONG, value STRING, patterns {_PATTERNS_SCHEMA}>>"
_PATTERNS_TYPE = pa.list_(pa.struct({"key": pa.int64(), "cue": pa.string()}))

Span = tuple[int, int]


def _find_emails(text: bytes) -> Iterator[Span]:
    """Yield email spans. Match the domain first and scan backwards to avoid rescanning long words without an @."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_BYTES)
        )
        min_start = domain.end() if start < domain.start() else domain.start() + 1
        if start < domain.start():
            yield start, domain.end()


def _extract_digits(value: bytes) -> list[int]:
    return [byte - ord("0") for byte in value if byte in b"0123456789"]


def _is_ipv4_address(value: bytes) -> bool:
    return all(
        len(part.lstrip(b"0")) <= 3 and int(part[-3:]) <= 255
        for part in value.split(b".")
    )


def _is_card_number(value: bytes) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _make_span_finder(
    pattern: re.Pattern[bytes], is_valid: Callable[[bytes], bool]
) -> Callable[[bytes], Iterator[Span]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


RULES = {
    "email": _find_emails,
    "ip": _make_span_finder(_IP, _is_ipv4_address),
    "card": _make_span_finder(_CARD, _is_card_number),
    "phone": _make_span_finder(
        _PHONE, lambda value: 9 <= len(_extract_digits(value)) <= 15
    ),
}


def _is_secret(text: bytes, start: int, end: int) -> bool:
    """Check whether a candidate is assigned to a credential name. Values without letters (dates, amounts) never match."""
    value = text[start:end]
    if len(value) < _MIN_SECRET_LENGTH or value.lower() == value.upper():
        return False
    return bool(
        _CREDENTIAL_NAME.search(text, max(start - _CREDENTIAL_NAME_BYTES, 0), start)
    )


def find_identifier_spans(text: bytes) -> list[tuple[str | None, int, int]]:
    """Return rule matches ordered by kind and start, then candidates that overlap none, with kind `SECRET` or None."""
    spans = [
        (kind, start, end) for kind, rule in RULES.items() for start, end in rule(text)
    ]
    matched_mask = np.zeros(len(text), bool)
    for _, start, end in spans:
        matched_mask[start:end] = True
    for match in _CANDIDATE.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(b"./-"))
        if end - start >= _MIN_CANDIDATE_LENGTH and not matched_mask[start:end].any():
            spans.append((SECRET if _is_secret(text, start, end) else None, start, end))
    return spans


def find_mentions(texts: TextBlock) -> pa.Array:
    """Return each text's identifiers and candidates with their code point offsets and lexical patterns."""
    trigger_offsets = np.flatnonzero(texts.translated(_DIGIT_OR_AT).view(bool))
    candidate_rows = np.flatnonzero(
        np.diff(np.searchsorted(trigger_offsets, texts.bounds))
    )
    candidate_texts = TextBlock.of(texts.strings().take(candidate_rows))
    matches = [
        (row, kind, text_start + start, text_start + end)
        for row, (text_start, text_end) in enumerate(
            zip(candidate_texts.bounds.tolist(), candidate_texts.bounds[1:].tolist())
        )
        for kind, start, end in find_identifier_spans(
            candidate_texts.data[text_start:text_end]
        )
    ]
    rows, starts, ends = (
        np.array([match[i] for match in matches], np.int64) for i in (0, 2, 3)
    )
    text_offsets = candidate_texts.code_points_before(candidate_texts.bounds[rows])
    words = candidate_texts.lower().words(LETTERS)
    keys = compute_pattern_keys(words)
    mentions = struct_array(
        kind=pa.array([kind for _, kind, _, _ in matches], pa.string()),
        start=candidate_texts.code_points_before(starts) - text_offsets,
        end=candidate_texts.code_points_before(ends) - text_offsets,
        value=pa.array(
            [candidate_texts.data[start:end] for _, _, start, end in matches],
            pa.string(),
        ),
        patterns=pa.array(
            [
                list(_extract_context_patterns(words, keys, row, *span))
                for row, _, *span in matches
            ],
            _PATTERNS_TYPE,
        ),
    )
    return list_array(
        mentions, np.searchsorted(candidate_rows[rows], np.arange(len(texts) + 1))
    )


def compute_pattern_keys(words: Words) -> np.ndarray:
    """Return the key of the pattern starting at each word, for each shape, or 0 if the pattern overruns its text."""
    hashes = words.hashes()
    remaining_words = words.bounds[offsets_to_run_ids(words.bounds) + 1] - np.arange(
        len(hashes)
    )
    keys = np.empty((len(_PATTERN_SHAPES), len(hashes)), np.int64)
    for shape, (size, _) in enumerate(_PATTERN_SHAPES):
        keys[shape] = hash_rows(
            hashes + shape, *(np.roll(hashes, -step) for step in range(1, size))
        ) * (size <= remaining_words)
    return keys


def _extract_context_patterns(
    words: Words, keys: np.ndarray, row: int, start: int, end: int
) -> Iterator[tuple[int, str]]:
    words_before = np.searchsorted(words.ends, start, "right")
    first_after = np.searchsorted(words.starts, end)
    for shape, (size, side) in enumerate(_PATTERN_SHAPES):
        first_word = words_before - size if side == "before" else first_after
        if words.bounds[row] <= first_word <= words.bounds[row + 1] - size:
            gap = (
                start - words.ends[words_before - 1]
                if side == "before"
                else words.starts[first_word] - end
            )
            if gap <= _CONTEXT_GAP:
                cue = [
                    words.distinct[code].as_py().decode()
                    for code in words.codes[first_word : first_word + size]
                ]
                yield int(keys[shape, first_word]), " ".join(
                    [*cue, PLACEHOLDER] if side == "before" else [PLACEHOLDER, *cue]
                )
