"""Test secret findings against Python regexes, and incremental scanning with the ledger. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from rollkeeper.llm.queries import secret_findings
from rollkeeper.llm.secret_scan import DEFAULT_RULES, BlobLedger, Rule
from tests.llm.corpora import make_documents, numbered, with_clashing_columns
from tests.support import assert_rows, row_multiset, read_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def plain_findings(text):
    findings = [
        (kind, match.start(), match.end(), match.start(group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@pytest.mark.usefixtures("small_keys_are_hot")
def test_findings_match_reference_regexes(spark, ledger):
    rng = random.Random(3)
    fragments = ["token", "SECRET", "api_Key", "=", ": ", '"', " ", "\n"]
    fragments += ["AKIA", "0123456789", "ABCDEFG", "abcdef", "😀", "ſ"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts += [
        None,
        "",
        "token: secret: abcdefghijklmnop",
        "😀 0123456789abcdef " * 20_000,
        *["a" * 16] * 100,
    ]
    actual = (
        ledger.scan(numbered(spark, texts))
        .orderBy("doc_id")
        .select("findings")
        .collect()
    )
    assert [list(map(tuple, findings)) for (findings,) in actual] == list(
        map(plain_findings, texts)
    )


def test_report_counts_and_hashes_base_findings(spark, data_root):
    def build_report_row(text):
        findings = plain_findings(text)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in findings)
        counts = (
            sum(finding[0] == kind for finding in findings) for kind in REFERENCE_RULES
        )
        return *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    data_dir = f"{data_root}/sf0.01"
    expected = (
        (row["doc_id"], *build_report_row(row["text"]))
        for row in read_rows(data_dir, "documents")
    )
    assert_rows(secret_findings(spark, data_dir).drop("secret_spans"), *expected)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_scans_only_new_blob_rule_pairs(spark, ledger, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        "rollkeeper.llm.secret_scan.MAX_BROADCAST_BLOBS", broadcast_limit
    )
    pin_rule, code_rule = Rule("pin", r"pin (\d+)", 1, 4), Rule("code", r"#\w+")

    def scan(texts, rules):
        before = row_multiset(
            ledger.scans().selectExpr("hex(blob)", "explode(versions)")
        )
        findings = ledger.scan(numbered(spark, texts), rules).selectExpr(
            "doc_id", "explode(findings.kind)"
        )
        return (
            findings,
            (
                row_multiset(
                    ledger.scans().selectExpr("hex(blob)", "explode(versions)")
                )
                - before
            ).total(),
        )

    findings, new_pair_count = scan(["pin 1234 #x", "clean", "pin 1234 #x"], [pin_rule])
    assert_rows(findings, (0, "pin"), (2, "pin"))
    assert new_pair_count == 2
    findings, new_pair_count = scan(
        ["clean", "pin 1234 #x", "#new"], [pin_rule, code_rule]
    )
    assert_rows(findings, (1, "pin"), (1, "code"), (2, "code"))
    assert new_pair_count == 2 + 2
    findings, new_pair_count = scan(
        ["pin 1234 #x"], [replace(pin_rule, min_length=5), code_rule]
    )
    assert_rows(findings, (0, "code"))
    assert new_pair_count == 1
    assert scan(["#new", "clean"], [pin_rule, code_rule])[1] == 0


def test_scan_preserves_columns_on_edge_cases_and_applies_additional_rules(
    spark, ledger
):
    text = "-----BEGIN RSA PRIVATE KEY----- ftp://madeup:madeup@example.org"
    files = with_clashing_columns(
        make_documents(spark, (None, text), (None, text))
    ).withColumnRenamed("rate", "findings")
    scanned = ledger.scan(files, DEFAULT_RULES)
    assert row_multiset(scanned.drop("findings", "blob")) == row_multiset(
        files.drop("findings", "text")
    )
    assert_rows(
        scanned.selectExpr("inline(findings)"),
        *[("private_key", 0, 31, 0), ("url_password", 35, 52, 45)] * 2,
    )
