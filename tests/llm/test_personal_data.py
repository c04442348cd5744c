"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prepspark.llm import queries
from prepspark.llm.identifiers import find_identifier_spans
from prepspark.llm.personal_data import KINDS, find_personal_data, redact
from prepspark.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_rows


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            map(
                int,
                "".join(
                    str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
                ),
            )
        )
        % 10
        == 0
    )


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (0",
                "b.c",
                "x@y.z",
                "255.",
                "256",
                "1.2.",
                "4111 1111 ",
                "00000",
                "+1",
            ]
        )
    )
)
def test_linear_scanners_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        span for span in find_identifier_spans(text.encode()) if span[0]
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    "run", [b"a", b"1", b"1 ", b"1.", b"a@", b"+1(", b"@a.b", b"(1", b"token=a1b2c3d4 "]
)
def test_long_runs_take_linear_time(run):
    assert find_identifier_spans(run * 100_000 + b"! x@y.z")[:1]


@pytest.mark.parametrize("folder", ["sample_dir", "empty_corpus_dir"])
def test_query_returns_all_rule_based_spans(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for doc in read_rows(data_dir, "documents"):
        spans = reference_pii_spans(doc["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        secret_spans = [
            ("secret", *m.span(1))
            for m in re.finditer(r'token = "(\w+)"', doc["text"] or "")
        ]
        serialized_with_secrets = ",".join(
            ":".join(map(str, span)) for span in spans + secret_spans
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_with_secrets,
            )
        )
    assert sorted(
        map(tuple, queries.personal_data_spans(spark, data_dir).collect())
    ) == sorted(expected)


def test_bootstrapping_discovers_unseen_identifiers_and_redacts_them(spark):
    local_numbers = [f"555-010{n}" for n in range(4)]
    expected_redactions = {
        **{
            f"Né 🙂, hotline: +1 202 555 01{n:02d}": "Né 🙂, hotline: [PHONE]"
            for n in range(30)
        },
        **{f"Hotline {number}.": "Hotline [PHONE]." for number in local_numbers},
        # No seed follows "dial". This cue is learned from the numbers discovered in the first iteration.
        **{f"dial {number}": "dial [PHONE]" for number in local_numbers},
        "dial (020) 7946 0000": "dial [PHONE]",
        "(020) 7946 0000": "[PHONE]",
        **{f"badge ZX-{n}0417": "badge [STAFF]" for n in range(5)},
        **{
            f"the 10.0.0.{n} is the host of the day": "the [IP] is the host of the day"
            for n in range(9)
        },
        "see 1.2.3.4@mail.example.org": "see [EMAIL]",
    }
    unchanged = [
        "the 20240131 build",
        "hotline closed",
        *EDGE_CASE_TEXTS[:-1],
        "no digits " * 50_000,
    ]
    texts = [*expected_redactions, *unchanged]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[30])])
    badges = [("staff", f"ZX-{n}0417") for n in range(4)]
    seeds = create_small_table(
        spark, [*badges, (None, None)], "kind STRING, value STRING"
    )
    findings = find_personal_data(docs, seeds)
    assert {"hotline <>", "dial <>", "badge <>"} <= {
        row.cue for row in findings.patterns.collect()
    }
    redacted = redact(docs, findings)
    assert redacted.columns == docs.columns
    expected = [
        (doc_id, expected_redactions.get(text, text))
        for doc_id, text, *_ in docs.collect()
    ]
    assert sorted((tuple(row[:2]) for row in redacted.collect()), key=str) == sorted(
        expected, key=str
    )


def test_assigned_secrets_become_seeds_and_are_redacted_everywhere(spark):
    keys = [f"kq{n}Zx81mWp" for n in range(4)]
    expected_redactions = {
        f"API_KEY={keys[0]}": "API_KEY=[SECRET]",
        f'{{"password": "{keys[1]}"}}': '{"password": "[SECRET]"}',
        f"é auth_token = '{keys[2]}'": "é auth_token = '[SECRET]'",
        f"Secret key: {keys[3]}.": "Secret key: [SECRET].",
        # No rule matches "Bearer". This cue is learned from the secrets above and then detects a new secret.
        **{f"Bearer {key}": "Bearer [SECRET]" for key in keys},
        "Bearer n0tSeenBefore": "Bearer [SECRET]",
        "I pasted n0tSeenBefore by mistake": "I pasted [SECRET] by mistake",
    }
    unchanged = [
        "kept secret: 2024-01-31",
        "token = x1",
        "a token of version1.2",
        "commit 9fceb02d0ae598e9",
        None,
    ]
    docs = documents(spark, enumerate([*expected_redactions, *unchanged]))
    redacted = redact(docs, find_personal_data(docs)).orderBy("doc_id")
    assert [row.text for row in redacted.collect()] == [
        *expected_redactions.values(),
        *unchanged,
    ]
