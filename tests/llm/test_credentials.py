"""Tests for detecting, linking and redacting secrets. All credentials and hosts are fake."""

from __future__ import annotations

import re
from random import Random

from matchmill.llm.credentials import find_secrets, redact_secrets
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
OPAQUE = "MadeUp+0" * 5

# Each rule is (secret kind, pattern, capture group, minimum length of that group).
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def _find_reference_spans(text: str) -> list[tuple]:
    matches = (
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def test_high_confidence_secrets_match_reference_scan(spark):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
    ]
    parts += ["AKIA", ACCESS, HEX, HEX[1:]]
    rng = Random(0)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)] + [
        "token=token: abcdefghij",
        "token= 1234567",
    ]

    spans_by_doc = dict(find_secrets(documents(spark, enumerate(texts))).collect())

    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if not span.weak
        ] == _find_reference_spans(text), text


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        "user=alice": [],
        f"see {OPAQUE} there": [],
        "user=alice at https://db.invalid": [],
        f"pwd=hunter2 {OPAQUE}": [],
        f"{ACCESS}\n{OPAQUE}": [OPAQUE],
        "é😀 user=alice pwd=hunter2": ["user=alice", "pwd=hunter2"],
        "host: db.invalid\npassword=made-up-secret": ["host: db.invalid"],
        "192.0.2.1:5432 pin=1234": ["192.0.2.1:5432", "pin=1234"],
        "sql://bob:hunter2@db.invalid/x": [
            "sql://bob:hunter2@db.invalid/x",
            "bob:hunter2",
        ],
        f"https://files.invalid/{OPAQUE}": [],
        "user=alice\n\npwd=hunter2": [],
        "user=alice\r\n[other]\r\npwd=hunter2": [],
        f"user=alice{' ' * 200}pwd=hunter2": ["user=alice", "pwd=hunter2"],
        f"user=alice{' ' * 201}pwd=hunter2": [],
        "user=alice\n \t--- \npwd=hunter2": [],
        f"deeply indented\n{' ' * 1_000_000}user=alice pwd=hunter2": [
            "user=alice",
            "pwd=hunter2",
        ],
    }

    spans_by_doc = dict(find_secrets(documents(spark, enumerate(cases))).collect())

    weak_matches = {
        text: [text[span.start : span.end] for span in spans_by_doc[n] if span.weak]
        for n, text in enumerate(cases)
    }
    assert weak_matches == cases


def test_redaction_preserves_rows_and_columns_on_edge_cases(spark):
    long_text = generate_text(0, 60_000)
    cases = [
        (None, None, None),
        (None, ACCESS, "[SECRET]"),
        (1, "", ""),
        (2, "nothing to hide, user=alice", "nothing to hide, user=alice"),
        (2, f'😀 token = "{HEX}" and {HEX}.', '😀 [SECRET]" and [SECRET].'),
        (3, f"token={HEX}Z{ACCESS} end", "[SECRET] end"),
        (3, f"token={HEX}Z{ACCESS} end", "[SECRET] end"),
        (4, f"{long_text} {ACCESS}", f"{long_text} [SECRET]"),
        (5, "user=alice pwd=hunter2 " * 1_000, "[SECRET] " * 2_000),
    ]
    input_df = documents(
        spark, [(doc_id, text, -1) for doc_id, text, _ in cases], "n_chars long"
    )
    expected_rows = [
        (doc_id, new, -1 if new == old else len(new)) for doc_id, old, new in cases
    ]

    redacted_df = redact_secrets(input_df, length_column="n_chars")

    assert redacted_df.dtypes == input_df.dtypes
    assert_same_rows(redacted_df, documents(spark, expected_rows, "n_chars long"))


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
