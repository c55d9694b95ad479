"""All credentials in this file are fake test data."""

import random
import re

from spokewise.llm import queries
from spokewise.llm.secret_scan import find_secrets
from tests.llm.corpus import sort_rows, documents, given, edge_case_rows, sha256

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force(text, whole_match=False):
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_for_secrets(spark, rows):
    return find_secrets(
        documents(spark, rows), owner="source", repository="doc_id"
    ).collect()


def test_base_spans_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "AKIA",
    ]
    fragments += ["Q7" * 8, "0a1b2c3d4e5f", "token=token: ", "ſecret="]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(100, 400)
    ] + edge_case_rows()
    rows.append((500, "token=abcdefg " * 20_000))
    actual = [
        (n, [f[:3] for f in findings if f.kind in REFERENCE_RULES])
        for n, findings in scan_for_secrets(spark, rows)
    ]
    assert sort_rows(actual) == sort_rows((n, brute_force(text)) for n, text in rows)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token, live_token, shared_token = (
        f"ghp_{name}Zq81LmW04xTb57Rk" for name in ("a", "b", "c")
    )
    rows = [(n, f"{example_token} secret=Hj3kPq9w", f"owner{n}") for n in range(6)]
    rows += [(n, f"use {live_token} here", "owner0") for n in range(10, 30)] * 2
    rows += [
        (40, shared_token, "owner1"),
        (41, shared_token, None),
        (42, shared_token, None),
    ]
    rows += [
        (50, "password: changeme", "owner1"),
        (51, "Zq81LmW04xTb57Rk" * 2, "owner1"),
    ]
    findings_by_id = {
        n: [
            (f.kind, f.start, f.n_repositories, f.n_owners, f.verdict) for f in findings
        ]
        for n, findings in scan_for_secrets(spark, rows)
    }
    assert findings_by_id[0] == [("assign", 29, 6, 6, "example")]
    assert findings_by_id[10] == [("vendor", 4, 20, 1, "live")]
    assert findings_by_id[40] == [("vendor", 0, 3, 2, "shared")]
    assert findings_by_id[50] == [("assign", 10, 1, 1, "placeholder")]
    assert findings_by_id[51] == [("opaque", 0, 1, 1, "live")]


def test_handles_empty_input(spark):
    assert scan_for_secrets(spark, []) == []


def test_query_reports_full_matches_ordered_by_offset(spark, tmp_path):
    # In the second text, the hex match overlaps the start of the assignment's key.
    rows = [
        (1, f"😀 Token = 'AKIA{'Q7' * 8}' secret=short"),
        (2, f"{'0f' * 12}api_key:Hj3kPq"),
    ]
    documents(spark, [*rows, (3, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    expected_spans = ["assign:2:31,access:11:31", "hex:0:25,assign:24:38", ""]
    assert [row[1:4] for row in actual] == [(1, 1, 0), (1, 0, 1), (0, 0, 0)]
    assert [row[4:6] for row in actual] == [
        (sha256(spans), spans) for spans in expected_spans
    ]


def test_query_matches_brute_force(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_findings(spark, data_dir).collect()
    }
    texts = given(data_dir, "documents", "doc_id", "text")
    assert len(rows_by_id) == len(texts) and any(
        row.live_spans for row in rows_by_id.values()
    )
    for doc_id, text in texts:
        spans = [
            ":".join(map(str, span)) for span in brute_force(text, whole_match=True)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        assert rows_by_id[doc_id][1:5] == (*counts, sha256(",".join(spans)))
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))
