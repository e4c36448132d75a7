"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelweir.llm import queries
from pixelweir.llm.guess_cost import MATCH_PENALTY, GuessEstimator, brute_force_cost
from pixelweir.llm.secret_scan import SecretScanner
from tests.llm.corpora import make_edge_case_rows, get_physical_plan

TEXTS = [
    "🙂é PASSWORD' :  'hunter2!' and Api_Key=abcde and apikey=abcdef",
    'token = "0123456789abcdef0123456789abcdef" 0123456789abcdef0123456',
    "AKIA" + "X" * 15 + " xAKIA" + "1" * 24 + "z",
    "secret=token=abcdefgh, token:token: abcdefgh ſecret=abcdefgh",
    "log in at ftp://ann:Tr0ub4dor&3@host.example",
    None,
    "",
]


def fixed_spans(text):
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("zxcvbnmMonkey", ["walk", "word"]),
        ("k9k9k9k9k9k91999", ["repeat", "date"]),
        ("summerXq7%fLpletmein", ["word", "brute_force", "word"]),
        ("", []),
    ],
)
def test_segments_values_into_patterns(value, kinds):
    assert [segment.kind for segment in GuessEstimator().cheapest(value)[1]] == kinds


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("pass word 1999 0102 qwer ty aa Z ! İ 7 adm1n".split()),
        max_size=7,
    ).map("".join)
)
def test_segmentation_minimizes_guess_cost(value):
    estimator = GuessEstimator()
    matches = list(estimator.patterns(value))

    @cache
    def min_cost_from(start):
        brute_force_costs = [
            (end, sum(map(brute_force_cost, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        match_costs = [
            (match.end, match.log10_guesses)
            for match in matches
            if match.start == start
        ]
        return min(
            (
                MATCH_PENALTY + cost + min_cost_from(end)
                for end, cost in brute_force_costs + match_costs
            ),
            default=0,
        )

    cost, segments = estimator.cheapest(value)
    assert (
        cost
        == pytest.approx(min_cost_from(0))
        == sum(MATCH_PENALTY + segment.log10_guesses for segment in segments)
    )
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize(
    "text, secret",
    [
        ("my password is Xk2!vq9z.", "Xk2!vq9z"),
        ("DB_PASSPHRASE = 'purple vortex 91 mango'", "purple vortex 91 mango"),
        ("postgres://ann:s7#Kqp2@db.example/x", "s7#Kqp2"),
        ("run --password Zq81mmTx now", "Zq81mmTx"),
        ("Authorization: Bearer eyJhbGci.OiJIUzI1", "eyJhbGci.OiJIUzI1"),
        ("the password is extraordinarily long", None),
        ("pwd = changeme", None),
        ("pwd = xxxxxxxxxxxxxxxxxxxx", None),
        ("pwd = ${DATABASE_PASSWORD}", None),
        ("pwd = read_setting(name)", None),
        ("Xk2!vq9z has no context", None),
    ],
)
def test_contextual_matches_are_filtered_by_guess_cost(text, secret):
    assert [
        text[finding.start : finding.end] for finding in SecretScanner().find(text)
    ] == ([secret] if secret else [])


def test_very_long_value_is_scored_as_one_span():
    value = (
        "".join(hashlib.sha256(bytes(n)).hexdigest() for n in range(500)) + "0" * 30_000
    )
    assert [finding[:3] for finding in SecretScanner().find(value)] == [
        ("hex", 0, len(value))
    ]


def test_fixed_format_spans_match_reference_regexes(spark, data_dir, tmp_path):
    texts = [
        *TEXTS,
        *(
            doc.text
            for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
        ),
    ]
    spark.createDataFrame(enumerate(texts), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, spans in zip(rows, map(fixed_spans, texts), strict=True):
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("password")
        ] == spans
    assert rows[4].spans == "password:20:31"


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    docs = [(0, "🙂 token = " + "ab12" * 6), (1, "AKIA" + "Z" * 16 + "SECRET=zzzzzz")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == [
        "assign:2:34,hex:10:34",
        "access:0:26,assign:20:33",
    ]
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in rows
    )


def test_redaction_removes_secrets_and_updates_char_count(spark):
    scanner = SecretScanner()
    redacted_df = scanner.redact(
        spark.createDataFrame(
            [(text, -1) for text in TEXTS], "text string, n_chars long"
        )
    )
    rows = scanner.scan(redacted_df).collect()
    assert not any(row.secrets for row in rows) and "Exchange" not in get_physical_plan(
        redacted_df
    )
    assert rows[1][:2] == ('token = "[SECRET]" 0123456789abcdef0123456', 42)
    assert [row[:2] for row in rows[-2:]] == [(None, -1), ("", -1)]


def test_edge_cases_and_empty_input_pass_through_unchanged(awkward, no_docs):
    scanner = SecretScanner()
    assert scanner.redact(awkward).collect() == awkward.collect()
    assert [row.secrets for row in scanner.scan(awkward).collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert scanner.redact(no_docs).collect() == scanner.scan(no_docs).collect() == []
