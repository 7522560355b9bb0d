"""Test secret detection and redaction in code and configuration. All credentials are fake."""

import hashlib
import re
import time

import pytest

from pitchledger.llm import jobs, secret_scan
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows, read_stored_rows

SECRET_VALUE = "zq8!Lw3#Vt7m"


def find_literal_secrets(text):
    return [
        (name, text[start:end])
        for kind, start, end, name, _ in secret_scan.scan_text(text)
        if kind == "literal"
    ]


@pytest.mark.parametrize(
    "code, name",
    [
        (f'dbPassword := "{SECRET_VALUE}"', "dbPassword"),
        (f"signing_key: str = '{SECRET_VALUE}'", "signing_key"),
        (f'{{"client_secret": "{SECRET_VALUE}", "user": "ana"}}', "client_secret"),
        (f"config['AUTH_TOKEN'] = '{SECRET_VALUE}'", "AUTH_TOKEN"),
        (f"<passphrase>{SECRET_VALUE}</passphrase>", "passphrase"),
        (f"database:\n  pwd: {SECRET_VALUE}\n  port: 5432", "pwd"),
        (f'a = "{SECRET_VALUE}"\nb = a\nconnect(host=h, password=b)', "password"),
        (f"X='{SECRET_VALUE}'\nexport PRIVATE_KEY=\"${{X}}\"", "PRIVATE_KEY"),
    ],
)
def test_detects_literal_assigned_to_sensitive_name(code, name):
    assert find_literal_secrets(code) == [(name, SECRET_VALUE)]


def test_detects_concatenated_literals_and_ignores_overwritten_value():
    code = 'p = "Rk4$old9Zz"\np = "zq8!Lw"\nq = p + "3#Vt7m"\nself.secret = q'
    assert find_literal_secrets(code) == [
        ("self.secret", "zq8!Lw"),
        ("self.secret", "3#Vt7m"),
    ]


@pytest.mark.parametrize(
    "code",
    [
        f'title = "{SECRET_VALUE}"',
        f'token_url = "{SECRET_VALUE}"',
        f'if password == "{SECRET_VALUE}":',
        'password = "<your password>"',
        'pwd = os.environ["PWD_2031"]',
        "The secret: nobody knows it yet.",
    ],
)
def test_benign_text_has_no_findings(code):
    assert secret_scan.scan_text(code) == []


@pytest.mark.parametrize(
    "piece", ["a=", '"', "token:", "<a>", "a=a+a\n", "\\", "'''x", "f"]
)
def test_scans_adversarial_input_in_linear_time(piece):
    start_time = time.process_time()
    secret_scan.scan_text(f"a='x'\n{piece * 20_000}\npassword = a")
    assert time.process_time() - start_time < 5


def test_redaction_changes_only_secrets(spark, no_docs):
    # The long texts span several slices of a single batch.
    secret_text = f"{generate_text(0, 50) * 5_000} 😀 token={'0f' * 20} AKIA{'Q7' * 8}. pwd = '{SECRET_VALUE}'"
    redacted_text = f"{generate_text(0, 50) * 5_000} 😀 token=[REDACTED] [REDACTED]. pwd = '[REDACTED]'"
    rows = [
        row for edge_case in EDGE_CASE_ROWS[:4] for row in (edge_case, (9, secret_text))
    ] + EDGE_CASE_ROWS[4:]
    docs_df = create_documents_df(spark, rows, clashing=True).coalesce(1)
    redacted_df = secret_scan.redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        redacted_text if text == secret_text else text for _, text in rows
    ]
    kinds = [
        [secret.kind for secret in row.secrets]
        for row in secret_scan.find_secrets(docs_df).collect()
    ]
    assert kinds == [
        ["assign", "hex", "access", "literal"] * (text == secret_text)
        for _, text in rows
    ]
    assert secret_scan.find_secrets(no_docs).isEmpty()


def test_assignment_span_covers_keyword_and_value():
    text = f"😀 db_Token = '{'0f' * 16}' token=short"
    assert [finding[:3] for finding in secret_scan.scan_text(text)] == [
        ("assign", 5, 46),
        ("hex", 14, 46),
    ]


def test_batch_without_candidates_is_unchanged(odd_docs):
    assert secret_scan.redact_secrets(odd_docs).collect() == odd_docs.collect()


def test_job_counts_and_hashes_spans_for_three_patterns(spark, sample_dir):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    patterns = {
        "assign": (assignment_pattern, 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    expected = []
    for row in read_stored_rows(sample_dir, "documents"):
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[1]) >= min_length
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind in patterns)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert any(row[1] for row in expected)
    assert_rows(jobs.secret_spans(spark, sample_dir).drop("spans"), expected)
