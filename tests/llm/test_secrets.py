import random
import re

from starwright.llm.secrets import redact_secrets, secrets_by_document
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_numbered_corpus,
)

# All credentials in this file are fake test data.
FAKE_ACCESS_KEY = "AKIA" + "TESTONLY" * 2
FAKE_SECRET_BLOB = "MadeUp0" * 6
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_strong_spans(doc_text):
    return sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, doc_text or "")
        if len(match[group]) >= min_length
    )


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        "Token",
        "api_key",
        "to\u212aen",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n\n",
        "abcdef012345",
        "AKIA",
        "TESTONLY",
    ]
    fragments += ["\U0001f600", "secret=", "pwd=", "x://"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)
    ]
    texts += [
        "token=token: abcdefg",
        f"\u00e9 secret=abcdef {FAKE_ACCESS_KEY} " * 5000,
        "a" * 300_000,
    ]
    for row, doc_text in zip(
        collect_sorted_by_id(secrets_by_document(make_numbered_corpus(spark, texts))),
        texts,
        strict=True,
    ):
        assert [
            span[:4] for span in row.spans if span.kind in PATTERNS
        ] == reference_strong_spans(doc_text)


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "see https://db.example.test/x": [],
        f"checksum {FAKE_SECRET_BLOB}": [],
        "user=alice host=db.example.test": [],
        f"pwd=made!up {FAKE_SECRET_BLOB}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_BLOB}": [("access", True), ("blob", True)],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_BLOB}": [("access", False)],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_BLOB}": [
            ("access", True),
            ("blob", True),
        ],
        f"{FAKE_SECRET_BLOB}{' ' * 201}{FAKE_ACCESS_KEY}": [("access", False)],
        "user=alice pwd=made!up host=db.example.test": [
            ("user", True),
            ("passphrase", True),
            ("host", True),
        ],
        f"https://example.test/{'x' * 900} token=madeup": [
            ("url", True),
            ("assign", True),
        ],
    }
    result = collect_sorted_by_id(
        secrets_by_document(make_numbered_corpus(spark, list(cases)))
    )
    assert [[(span.kind, span.linked) for span in row.spans] for row in result] == list(
        cases.values()
    )


def test_spans_are_reported_per_row_for_duplicate_and_null_ids(spark):
    rows = [
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, f"x {FAKE_ACCESS_KEY}"),
        (1, "clean"),
        (None, f"xy {FAKE_ACCESS_KEY}"),
    ]
    result = secrets_by_document(make_corpus(spark, rows)).collect()
    assert sorted([span.start for span in row.spans] for row in result) == [
        [],
        [0],
        [0],
        [2],
        [3],
    ]


def test_redaction_masks_only_secret_values(spark):
    cases = {
        f'\U0001f600 token = "{"ab" * 20}" end': '\U0001f600 token = "#" end',
        f"\ufeff{FAKE_ACCESS_KEY}\ufeff{FAKE_SECRET_BLOB}\ufffe": "\ufeff#\ufeff#\ufffe",
        FAKE_ACCESS_KEY: "#",
        f"{FAKE_ACCESS_KEY} " * 3000: "# " * 3000,
        "https://example.test/page": "https://example.test/page",
        "": "",
        None: None,
    }
    docs_df = make_corpus(
        spark,
        [
            *enumerate(cases),
            (50, FAKE_ACCESS_KEY),
            (50, FAKE_ACCESS_KEY),
            (None, FAKE_ACCESS_KEY),
        ],
    )
    redacted_df = redact_secrets(docs_df, marker="#")
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        *cases.values(),
        "#",
        "#",
        "#",
    ]
    assert {value for row in redacted_df.collect() for value in row[2:]} == {"extra"}
