"""Test the secret scanner. All credentials in this file are fake."""

import hashlib
import random
import re
import string

from plaintlake.llm import queries
from plaintlake.llm.secrets import ALLOW_LIST, SecretScanner
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import corpora

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_TOKEN = "q7Zp2Lx9Vd4Kc8Rm1Tn6Bw3Y"
RANDOM_HEX = "9F3C71E0B84D26A5F1C7"


def reference_findings(doc_id, text):
    findings = sorted(
        (match.start(), index, f"{kind}:{match.start()}:{match.end()}")
        for index, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    )
    counts = {
        f"n_{rule[0]}": sum(rule_index == index for _, rule_index, _ in findings)
        for index, rule in enumerate(SECRET_PATTERNS)
    }
    serialized = ",".join(span for _, _, span in findings)
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(serialized.encode()).hexdigest(),
        "spans": serialized,
    }


def assert_known_secrets_detected(spark, data_dir):
    rows = collect_rows(queries.secret_findings(spark, data_dir))
    for row in rows:
        row["spans"] = ",".join(
            span for span in row["spans"].split(",") if not span.startswith("entropy")
        )
    assert_same_rows(rows, [reference_findings(*row) for row in corpora.read(data_dir)])


def scan(spark, texts, scanner=SecretScanner()):
    spans_df = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", scanner.spans("text")
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in spans_df.collect()
    ]


def test_secret_findings_match_reference(spark, corpus_dir):
    assert_known_secrets_detected(spark, corpus_dir)


def test_handles_adjacent_overlapping_and_too_short_matches(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWD",
        "api_key",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "to\N{KELVIN SIGN}en",
    ]
    parts += ["=", "=", ":", " ", '"', "AKIA", "Z9" * 4, "ab12" * 3, "😀"]
    rows = [(doc_id, "".join(rng.choices(parts, k=60))) for doc_id in range(400)]
    assert_known_secrets_detected(
        spark, corpora.write(tmp_path, [*rows, (400, "secret=token: abcdefgh")])
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    data_dir = corpora.write(tmp_path, [(0, f'é😀 Token = "{"a" * 24}" passwd: short')])
    (row,) = collect_rows(queries.secret_findings(spark, data_dir))
    assert (row["n_assign"], row["n_access"], row["n_hex"], row["spans"]) == (
        1,
        0,
        1,
        "assign:3:36,hex:12:36",
    )
    assert row["base_sha256"] == hashlib.sha256(b"assign:3:36,hex:12:36").hexdigest()


def test_entropy_detects_unknown_secret_formats_even_when_padded(spark):
    padded = "x" * 80 + RANDOM_TOKEN + "y" * 80
    assert scan(
        spark,
        [
            f"é😀 {RANDOM_TOKEN}.",
            f"id {RANDOM_HEX}",
            padded,
            "A1" * 20,
            RANDOM_TOKEN[:19],
            None,
        ],
    ) == [
        [("entropy_token", RANDOM_TOKEN)],
        [("entropy_hex", RANDOM_HEX), ("entropy_token", RANDOM_HEX)],
        [("entropy_token", padded)],
        [],
        [],
        [],
    ]


def test_detects_nearly_all_random_keys(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=40))
        for _ in range(300)
    ]
    assert sum(map(bool, scan(spark, keys))) >= 297


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    non_secrets = [
        "3f2b8c1e-9d4a-4e76-b5c0-7a1d6e8f9032",
        "QuickBrownFoxJumpsOverLazyDog",
        "org/quick-brown_fox/jumps-lazy",
        "31415926535897932384626",
        f"EXAMPLE{RANDOM_TOKEN}",
    ]
    assert not any(scan(spark, non_secrets)) and all(
        scan(spark, non_secrets[1:], SecretScanner(allow_list=()))
    )
    custom_scanner = SecretScanner(allow_list=(*ALLOW_LIST, "q7Z.*"))
    assert scan(spark, [RANDOM_TOKEN, f"token: {RANDOM_TOKEN}"], custom_scanner) == [
        [],
        [("assign", RANDOM_TOKEN)],
    ]


def test_redaction_merges_overlapping_findings(spark):
    texts = [
        f'é token = "{RANDOM_HEX.lower() * 2}" and {RANDOM_TOKEN}!',
        "nothing here",
        None,
    ]
    redacted_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(SecretScanner().redact("text", "#"))
    assert [row[0] for row in redacted_df.collect()] == [
        'é token = "#" and #!',
        "nothing here",
        "",
    ]
