"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import re
from hashlib import sha256

import pytest

from ledgerloom.llm import queries, secret_scan
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA
from tests.support import bag

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text):
    spans = [
        (match.start(), 0, match.end())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        (match.start(), 1, match.end())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (match.start(), 2, match.end())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        (secret_scan.BASE_KINDS[kind], start, end) for start, kind, end in sorted(spans)
    ]


def extra_findings(text):
    findings = secret_scan.find_secrets(text)
    return [
        (kind, text[start:end])
        for kind, start, end, *_ in findings
        if kind not in secret_scan.BASE_KINDS
    ]


def test_secret_spans_include_all_base_spans_for_sample_documents(
    spark, sample_dir, sample_texts
):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and sum(row.n_assign for row in rows) > 0
    for row in rows:
        spans = base_spans(sample_texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in secret_scan.BASE_KINDS
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)


@pytest.mark.parametrize(
    "text",
    [
        "🙂 é PassWord': 'abcdef' token=abc secret=token=abcdefgh ſecret=abcdefgh",
        "AKIA" + "A1" * 8 + " AKIAAKIA" + "B" * 11 + " AKIA" + "1" * 24,
        "f" * 23 + " " + "0a" * 12 + "g" + "apikey:" + "9" * 30,
    ],
)
def test_base_spans_match_reference_on_boundary_cases(text):
    actual = [
        finding[:3]
        for finding in secret_scan.find_secrets(text)
        if finding.kind in secret_scan.BASE_KINDS
    ]
    assert actual == base_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        'db_password: str = "p@ss!w0rd"',
        "const clientSecret = `p@ss!w0rd`;",
        '{"user": "ann", "signing-key": "p@ss!w0rd"}',
        "settings['DB_PWD'] = 'p@ss!w0rd'",
        'authToken := "p@ss!w0rd"',
        "'passphrase' => 'p@ss!w0rd',",
        "export MASTER_KEY=p@ss!w0rd # rotate soon",
        'dsn = "Server=db;User=ann;Pwd=p@ss!w0rd;Port=1"',
        'db_pwd = os.getenv("DB_PWD", "p@ss!w0rd")',
        "const pwd = process.env.PWD || 'p@ss!w0rd';",
        "<login><password>p@ss!w0rd</password></login>",
        '<add key="ApiKey" value="p@ss!w0rd"/>',
        "- name: DB_PASSWORD\n  value: p@ss!w0rd\n",
        "Don't tell, but it's password = \"p@ss!w0rd\" in the file.",
    ],
)
def test_detects_secret_literals_across_syntaxes(text):
    assert extra_findings(text) == [("literal", "p@ss!w0rd")]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('a = "zq81-kk"\nb = a\nconnect(password=b)', [("propagated", "zq81-kk")]),
        (
            'a = "zq81"\napi_key = a + "-kk7"',
            [("propagated", "zq81"), ("literal", "-kk7")],
        ),
        (
            'a = "zq81"\nb = "kk7"\ntoken = f"{a}{b}"',
            [("propagated", "zq81"), ("propagated", "kk7")],
        ),
        ("X=zq81-kk\nDB_PASSWORD=${X}\nSECRET=$X", [("propagated", "zq81-kk")]),
        ('a = "old-one1"\na = "new-one2"\npwd = a', [("propagated", "new-one2")]),
        ('a = "zq81-kk"\na = input()\npwd = a', []),
        ('a = """zq81\nkk/7"""\nprivate_key = a', [("propagated", "zq81\nkk/7")]),
    ],
)
def test_detects_secrets_through_constant_propagation(text, expected):
    assert extra_findings(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'title = "p@ss!w0rd"',
        'password_file = "/run/x1"',
        'password = os.environ["DB_PW1"]',
        "pwd = self.options.value",
        'pwd = "${FROM_OUTSIDE}"',
        'pwd = "<your password>"',
        'if pwd == "p@ss!w0rd": pass',
        'tokenizer = "byte-bpe-50k"',
        "She kept one secret: love.",
    ],
)
def test_benign_assignments_produce_no_extra_findings(text):
    assert extra_findings(text) == []


def test_scales_to_long_assignment_chains_and_repeated_operators():
    doubling_chain = 'a = "zq81"\n' + "a = a + a\n" * 20_000 + "pwd = a"
    assert extra_findings(doubling_chain) == [("propagated", "zq81")]
    assert (
        extra_findings("a:" * 100_000)
        == extra_findings("a=" * 100_000)
        == extra_findings('a="' * 50_000)
        == []
    )


def test_redaction_replaces_only_secret_values(spark):
    rows = [
        (1, f'x token = "{"ab12" * 10}" y'),
        (2, 'a = "zq81-kk"; pwd = a'),
        (3, "clean: text"),
        (4, None),
    ]
    redacted_df = secret_scan.redact(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert bag(redacted_df) == bag(
        [(1, 'x token = "[REDACTED]" y'), (2, 'a = "[REDACTED]"; pwd = a'), *rows[2:]]
    )
    assert all(row.secrets == [] for row in secret_scan.scan(redacted_df).collect())


def test_scan_returns_one_row_per_edge_case_row(odd_documents, no_documents):
    rows = secret_scan.scan(odd_documents).collect()
    assert bag((row.doc_id, row.text) for row in rows) == bag(EDGE_CASE_ROWS)
    assert [(row.doc_id, *finding[:3]) for row in rows for finding in row.secrets] == [
        (6, "hex", 0, 5_001)
    ]
    assert secret_scan.redact(odd_documents).columns == odd_documents.columns
    assert (
        secret_scan.scan(no_documents).collect()
        == secret_scan.redact(no_documents).collect()
        == []
    )
