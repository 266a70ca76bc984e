"""All credentials, users and hosts in these tests are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from emberline.llm import queries
from emberline.llm.secrets import find_secrets, redact_secrets
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import documents, keeps_clashes, run_sql, with_conflicting_columns

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0" * 2
FAKE_SECRET_KEY = "MadeUp/Key" * 4

CASES = [
    ("password = hunter2", []),
    ("user = ann host: db.example", []),
    (FAKE_SECRET_KEY, []),
    ("user = ann password = hunter2", ["ann", "hunter2"]),
    ("é🙂 pwd:abcd at https://db.example:5432/x", ["abcd", "db.example:5432"]),
    (f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}", [FAKE_ACCESS_KEY_ID, FAKE_SECRET_KEY]),
    (f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}", [FAKE_ACCESS_KEY_ID]),
    (f"{FAKE_ACCESS_KEY_ID}\n[other]\n{FAKE_SECRET_KEY}", [FAKE_ACCESS_KEY_ID]),
    (
        f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}",
        [FAKE_SECRET_KEY, FAKE_ACCESS_KEY_ID],
    ),
    (f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}", [FAKE_ACCESS_KEY_ID]),
    (f"{FAKE_ACCESS_KEY_ID} {'Longword' + 'longword' * 5}", [FAKE_ACCESS_KEY_ID]),
    ("mysql://ann:pw@db.example", ["pw", "db.example"]),
    ("https://code.example/commit 0123456789abcdef", ["0123456789abcdef"]),
    ("login=ann password=${FROM_VAULT}", []),
]


def test_weak_matches_require_nearby_complementary_match(spark):
    docs_df = documents(spark, enumerate(text for text, _ in CASES))
    spans = rows(find_secrets(docs_df), "doc_id", "start", "end", "linked_kinds")
    for case_id, (text, expected) in enumerate(CASES):
        assert [
            text[start:end] for doc_id, start, end, _ in spans if doc_id == case_id
        ] == expected
    assert [kinds for doc_id, _, _, kinds in spans if doc_id == 5] == [
        ["opaque"],
        ["access"],
    ]


def test_strong_spans_match_python_regex_search(spark):
    key_pattern = "(?i)(?:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (rf"""{key_pattern}["']? *[:=] *["']?([\w+/.=-]+)""", 12),
        "access": (r"(AKIA[A-Z0-9]+)", 18),
        "hex": (r"([0-9a-f]+)", 16),
    }
    rng = random.Random(4)
    fragments = [
        "TOKEN",
        "ſecret",
        "api_Key",
        "=",
        "=",
        ": '",
        " ",
        "AKIA",
        "ABCDEF7",
        "deadbeef",
        "🙂",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    expected = [
        (doc_id, kind, *match.span(1))
        for doc_id, text in enumerate(texts)
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    result_df = find_secrets(documents(spark, enumerate(texts))).where("NOT is_weak")
    assert rows(result_df, "doc_id", "kind", "start", "end") == sorted(expected)
    assert {span[1] for span in expected} == set(patterns)


def test_redaction_preserves_edge_case_rows_and_columns(spark):
    secret_text = 'a token="0123456789abcdef0123" b'
    large_text = "x " * 1_000_000 + f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}\n" * 5000
    data = [
        (1, secret_text),
        (1, secret_text),
        (1, "clean"),
        (2, None),
        (3, ""),
        (4, "pwd=alone"),
        (None, secret_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*data, (5, large_text)]), "spans", "text_hash"
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns and all(
        map(keeps_clashes, redacted_df.collect())
    )
    assert rows(redacted_df, "doc_id", "text") == [
        *[(1, 'a token="#" b')] * 2,
        *data[2:6],
        (5, "x " * 1_000_000 + "# #\n" * 5000),
        (None, 'a token="#" b'),
    ]


@pytest.mark.parametrize("scan", [find_secrets, redact_secrets])
def test_empty_input_returns_no_rows(spark, scan):
    assert scan(documents(spark, [])).collect() == []


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = ['🙂 Token = "0123456789abcdef"', "password=elevenchars", None]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:27,hex:11:27"
    assert rows(queries.secret_spans(spark, str(tmp_path)).drop("n_linked")) == [
        (0, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans),
        *((doc_id, 0, 0, 0, sha256().hexdigest(), "") for doc_id in (1, 2)),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.secret_spans(spark, data_dir).drop("spans", "n_linked")
    assert_same_rows(result_df, run_sql("strong_secret_spans", "documents", data_dir))
