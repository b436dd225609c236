"""Secret findings match a regex reference, and no blob is scanned twice by the same rule."""

import hashlib
import re
import time
from contextlib import nullcontext

import pytest

from tests.helpers import (
    assert_same_rows,
    make_df,
    large_input_paths,
    collect_sorted_rows,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_rows,
    write_corpus_tables,
)
from threadmill.llm.queries import secret_findings
from threadmill.llm.secret_scan import (
    BASE_RULES,
    LEDGER_SETTING,
    RULES,
    BlobLedger,
    Rule,
    redact,
)

# All credentials in this file are dummy values for testing.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
EDGE_CASE_TEXTS = [
    f'😀é TOKEN = "{HEX}" and {ACCESS}, api_key:{ACCESS}',
    "token=token: abcdefg, PassWd':'sixsix, secret=short, ſecret=notasecret, toKen=notasecret",
    f"{HEX[:23]} {HEX[:24]}G {ACCESS[:19]} AKIAAKIA{'Z' * 12} password\t=tabbedaway",
]


def reference_secret_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_regex_reference(spark, sample_dir, tmp_path):
    rows = (
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
        + make_edge_case_rows(2000)
        + [*enumerate(EDGE_CASE_TEXTS, 3000)]
    )
    expected = []
    for doc_id, text in rows:
        spans = reference_secret_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(
        secret_findings(spark, write_corpus_tables(tmp_path, rows)).collect(), expected
    )


@pytest.mark.parametrize("paths", [nullcontext, large_input_paths])
def test_assignment_span_starts_at_key_name(spark, tmp_path, paths):
    rows = [
        (1, f"é Token = '{HEX}'"),
        (2, "password = short"),
        (3, f"😀 api_key:{ACCESS}"),
    ]
    findings = [
        (1, 1, 0, 1, "assign:2:43,hex:11:43"),
        (2, 0, 0, 0, ""),
        (3, 1, 1, 0, "assign:2:30,access:10:30"),
    ]
    expected = [
        (*row, hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        for *row, serialized in findings
    ]
    with paths(spark):
        assert_same_rows(
            secret_findings(spark, write_corpus_tables(tmp_path, rows)).collect(),
            expected,
        )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path, as_if_large):
    def scan(history, rules):
        versions_df = make_df(spark, "file string, revision int, text string", history)
        result = BlobLedger(spark, str(tmp_path)).scan(
            versions_df, ["file", "revision"], rules
        )
        return result.n_scanned_pairs, [
            list(map(tuple, row[2]))
            for row in collect_sorted_rows(result.findings.drop("blob"))
        ]

    history = [
        ("a", 1, HEX),
        ("a", 2, "clean"),
        ("b", 1, HEX),
        ("c", 1, HEX),
        ("d", 1, HEX),
    ]
    hex_spans = [("hex", 0, 32)]
    assert scan(history, BASE_RULES) == (
        6,
        [hex_spans, [], hex_spans, hex_spans, hex_spans],
    )
    (tmp_path / "scan-that-was-stopped").mkdir()
    (tmp_path / "scan-that-was-stopped" / "part-0.parquet").write_bytes(b"half a file")
    assert scan(history[:3], BASE_RULES) == (0, [hex_spans, [], hex_spans])
    changed_rules = (*BASE_RULES[:2], Rule("hex", "[0-9]{10}"))
    digit_spans = [("hex", 0, 10), ("hex", 16, 26)]
    assert scan([*history[:2], ("b", 2, ACCESS)], changed_rules) == (
        2 + 3,
        [digit_spans, [], [("access", 0, 20)]],
    )


def test_detects_additional_secret_formats():
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
        "web_token": f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20}",
        "service_token": "ghp_" + "MadeUp" * 6,
        "url_password": "postgres://ann:made-up@example.org/db",
    }
    assert {
        kind: [rule.kind for rule in RULES if rule.find(text)]
        for kind, text in samples.items()
    } == {kind: [kind] for kind in samples}


@pytest.mark.parametrize("paths", [nullcontext, large_input_paths])
def test_redact_masks_only_secrets(spark, paths):
    clean_rows = [(*row, "xa", None, 7) for row in make_edge_case_rows()]
    secret_rows = [
        (1, EDGE_CASE_TEXTS[0]),
        (1, EDGE_CASE_TEXTS[0]),
        (None, HEX + ACCESS),
        (2, f"secret=x{HEX}-{ACCESS}-y z"),
    ]
    expected_texts = ['😀é TOKEN = "#" and #, api_key:#'] * 2 + ["#", "secret=# z"]
    expected = clean_rows + [
        (row[0], text, None, None, len(text))
        for row, text in zip(secret_rows, expected_texts)
    ]
    with paths(spark):
        redacted_df = redact(
            documents(spark, clean_rows + secret_rows),
            BlobLedger(spark),
            mask="#",
            length_column="n_chars",
        )
        assert_same_rows(redacted_df.collect(), documents(spark, expected).collect())


def test_redacts_megabytes_of_secrets_and_partial_matches_within_time_limit(spark):
    n_lines = 130_000
    partial_matches = "eyJ-" * 1_250_000
    rows = [
        (1, f"{HEX}  fïle\n" * n_lines),
        (2, f"{partial_matches} eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20}"),
    ]
    start_time = time.monotonic()
    redacted_rows = collect_sorted_rows(
        redact(documents(spark, rows), BlobLedger(spark), mask="#"), "doc_id", "text"
    )
    assert time.monotonic() - start_time < 60
    assert redacted_rows == [(1, "#  fïle\n" * n_lines), (2, f"{partial_matches} #")]


def test_ledger_set_in_session_config_persists_across_runs(spark, tmp_path, configure):
    configure(LEDGER_SETTING, str(tmp_path))
    corpus = documents(spark, [(1, HEX), (2, "clean")])
    assert [BlobLedger(spark).scan(corpus).n_scanned_pairs for _ in range(2)] == [
        2 * len(RULES),
        0,
    ]
