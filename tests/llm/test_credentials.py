"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import math
import random
import re

from quotemill.llm.credentials import (
    DETECTORS,
    MAX_GAP,
    SECRET,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import collect_sorted_by_id, documents, make_edge_case_texts

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
HEX_SECRET = "0123456789abcdef" * 2
OPAQUE_SECRET = "MadeUp0/" * 5

FRAGMENTS = [
    *(
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:15],
        ACCESS_KEY_ID[:16],
        HEX_SECRET,
        HEX_SECRET[:-1],
        HEX_SECRET.upper(),
        OPAQUE_SECRET,
        f'token = "{HEX_SECRET}"',
    ),
    *(
        "PassWord:made-up8",
        "api_key='made.up'",
        "token=secret: made-up-too",
        "ſecret=made-up-too",
        "pwd=madeup",
    ),
    *(
        "user: nobody",
        "host=db.example.org:5432",
        "https://example.org",
        "db://nobody:madeup@example.org",
    ),
    *("😀é", "\n", "\n\n", "\n[section]\n", "filler " * 14, "filler " * 28),
]


def reach(kind: str, matched_text: str) -> float:
    return (
        math.inf
        if kind in ("account", "passcode") or matched_text.startswith("host=")
        else MAX_GAP
    )


def find_credentials_brute_force(text: str) -> list[tuple[int, int, str]]:
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n[ \t\r]*(?=\n|\[.+\]\n|---)", text)
    ]
    candidates = [
        (
            match.start(),
            match.end(),
            detector,
            sum(boundary <= match.start() for boundary in scope_boundaries),
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if not detector.min_value or len(match[1]) >= detector.min_value
    ]
    findings = [
        (start, end, detector.kind)
        for start, end, detector, scope in candidates
        if detector.strong
        or any(
            (detector.role == SECRET) != (other_detector.role == SECRET)
            and 0
            <= max(other_start - end, start - other_end)
            <= reach(detector.kind, text[start:end])
            for other_start, other_end, other_detector, other_scope in candidates
            if other_scope == scope
        )
    ]
    return sorted(findings, key=lambda finding: finding[0])


def collect_matched_texts(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    findings = collect_sorted_by_id(scan_secrets(documents(spark, texts)), "findings")
    return [
        [(kind, text[start:end]) for start, end, kind in spans]
        for text, spans in zip(texts, findings, strict=True)
    ]


def test_findings_match_brute_force_search(spark):
    rng = random.Random(3)
    texts = [
        rng.choice([" ", " ", ""]).join(rng.choices(FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(400)
    ]
    texts += make_edge_case_texts()
    expected = [find_credentials_brute_force(text or "") for text in texts]
    assert (
        collect_sorted_by_id(scan_secrets(documents(spark, texts)), "findings")
        == expected
    )


def test_strong_detectors_enforce_min_length_and_allow_overlaps(spark):
    texts = [
        f'😀 TOKEN = "{HEX_SECRET}"',
        "secret=1234567 secret=12345678",
        f"{ACCESS_KEY_ID[:15]} {ACCESS_KEY_ID[:16]} {HEX_SECRET[1:]}",
    ]
    assert collect_matched_texts(spark, [*texts, "token=secret: made-up-too"]) == [
        [("assign", f'TOKEN = "{HEX_SECRET}'), ("hex", HEX_SECRET)],
        [("assign", "secret=12345678")],
        [("access", ACCESS_KEY_ID[:16])],
        [],
    ]


def test_weak_candidates_require_counterpart_in_scope_and_within_max_gap_if_unnamed(
    spark,
):
    login_findings = [("account", "user=nobody"), ("passcode", "pwd=madeup")]
    cases = {
        f"checksum {OPAQUE_SECRET}": [],
        f"{ACCESS_KEY_ID},{OPAQUE_SECRET}": [
            ("access", ACCESS_KEY_ID),
            ("opaque", OPAQUE_SECRET),
        ],
        "user=nobody host=example.org": [],
        f"pwd=madeup {OPAQUE_SECRET}": [],
        f"https://example.org/a {OPAQUE_SECRET}": [
            ("endpoint", "https://example.org"),
            ("opaque", OPAQUE_SECRET),
        ],
        "user=nobody\npwd=madeup": login_findings,
        "user=nobody\n\npwd=madeup": [],
        "[one]\nuser=nobody\n[two]\npwd=madeup": [],
        "user=nobody" + " " * MAX_GAP + "pwd=madeup": login_findings,
        "user=nobody" + " " * (MAX_GAP + 1) + "pwd=madeup": login_findings,
        "https://example.org"
        + " " * MAX_GAP
        + OPAQUE_SECRET: [
            ("endpoint", "https://example.org"),
            ("opaque", OPAQUE_SECRET),
        ],
        "https://example.org" + " " * (MAX_GAP + 1) + OPAQUE_SECRET: [],
    }
    assert collect_matched_texts(spark, list(cases)) == list(cases.values())


def test_redacts_named_credentials_in_same_section_at_any_distance(spark):
    filler, key = (
        "\n" + "# a comment\nretries = 3\n" * 500,
        "aws_secret_access_key = " + OPAQUE_SECRET,
    )
    cases = {
        ACCESS_KEY_ID + filler + key: f"X{filler}aws_secret_X",
        key + filler + ACCESS_KEY_ID: f"aws_secret_X{filler}X",
        f"host=example.org{filler}pwd=madeup": f"X{filler}X",
        f"{ACCESS_KEY_ID}{filler}[other]\n{key}": f"X{filler}[other]\n{key}",
    }
    assert collect_sorted_by_id(
        redact_secrets(documents(spark, list(cases)), "X"), "text"
    ) == list(cases.values())


def test_redaction_replaces_merged_spans_and_preserves_other_text(spark):
    texts = [
        f'é😀 token = "{HEX_SECRET}" and {ACCESS_KEY_ID}',
        f"{HEX_SECRET} ü",
        f"{HEX_SECRET}{ACCESS_KEY_ID}",
        "user=nobody",
        None,
        "",
    ]
    redacted_df = redact_secrets(
        documents(spark, texts), "[X]", length_column="n_chars"
    )
    expected = ['é😀 [X]" and [X]', "[X] ü", "[X]", "user=nobody", None, ""]
    assert collect_sorted_by_id(redacted_df, "text", "n_chars") == [
        (text, len(text or "")) for text in expected
    ]


def test_fully_redacts_text_with_thousands_of_credentials(spark):
    docs_df = documents(spark, ["é user=nobody pwd=madeup " * 10_000])
    assert collect_sorted_by_id(redact_secrets(docs_df, "X"), "text") == [
        "é X X " * 10_000
    ]
