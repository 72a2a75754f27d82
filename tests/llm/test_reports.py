"""Tests for the reports and the pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from base64 import b32encode
from pathlib import Path

import pytest

import corpus_pipeline
from starwright.llm import reports
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    text,
    write_tables,
)

SQL_DIR = Path(reports.__file__).with_name("sql")
DOCUMENT_REPORTS = [
    reports.toxicity_scores,
    reports.secret_spans,
    reports.quality_sample,
    reports.token_counts,
    reports.near_duplicate_classes,
    reports.packing_layout,
    reports.benchmark_leaks,
    reports.repeated_passages,
    reports.repetition_verdicts,
]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("no_rows"), make_corpus(spark, [])
    )


@pytest.fixture(scope="module")
def not_utf8(spark, tmp_path_factory):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "IF(id = 0, NULL, CAST(X'6120FF20E282' AS STRING)) AS text"
    )
    return write_tables(
        spark,
        tmp_path_factory.mktemp("not_utf8"),
        docs,
        [(0, 1, 0), (1, 1, 1)],
        [(None, None)],
    )


@pytest.mark.parametrize(
    "job", [*DOCUMENT_REPORTS, reports.warc_round_trip, corpus_pipeline.run]
)
def test_empty_input_returns_empty_result(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


@pytest.mark.parametrize("job", [*DOCUMENT_REPORTS, reports.warc_round_trip])
def test_invalid_utf8_does_not_drop_rows(spark, not_utf8, job):
    assert len(job(spark, not_utf8).collect()) == 3


def test_repeated_passages_match_plain_sql(spark, larger_sample_dir):
    result = reports.repeated_passages(spark, larger_sample_dir)
    assert_matches_sql(
        result, larger_sample_dir, (SQL_DIR / "repeated_passages.sql").read_text()
    )


def test_repetition_counts_match_plain_sql(spark, sample_dir):
    result = reports.repetition_verdicts(spark, sample_dir)
    assert_matches_sql(
        result.select(result.columns[:7]),
        sample_dir,
        (SQL_DIR / "repetition_counts.sql").read_text(),
    )


def test_held_out_toxicity_f1_exceeds_threshold(spark, larger_sample_dir):
    labels = reports.read_table(spark, larger_sample_dir, "labels")
    scored = (
        reports.toxicity_scores(spark, larger_sample_dir)
        .join(labels, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    held_out = [row for row in scored if row.held_out]
    true_positives = sum(row.predicted and row.toxic for row in held_out)
    assert (
        2 * true_positives / sum(row.predicted + row.toxic for row in held_out) > 0.85
    )


def test_warc_round_trip_includes_every_page(spark, larger_sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, _, html in sorted(
        reports.read_table(spark, larger_sample_dir, "pages").collect()
    ):
        payload = html.encode()
        first_id = first_id_by_html.setdefault(html, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert_same_rows(
        reports.warc_round_trip(spark, larger_sample_dir).collect(), expected
    )


def test_revisit_record_reports_original_payload_length(spark, not_utf8):
    records = reports.warc_round_trip(spark, not_utf8).drop("payload_digest").collect()
    assert sorted(records) == [
        (0, 0, "response", None),
        (1, 6, "response", None),
        (2, 6, "revisit", 1),
    ]


def test_reports_secret_spans_and_their_digest(spark, tmp_path):
    # The credentials are fake.
    input_dir = write_tables(
        spark,
        tmp_path,
        make_corpus(spark, [(1, f"user=bob token={'a' * 24}"), (2, None)]),
    )
    strong_spans = "assign:9:39,hex:15:39"
    assert collect_sorted_by_id(reports.secret_spans(spark, input_dir)) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            f"user:0:8,{strong_spans}",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    # The insults and the password are synthetic test data.
    benchmark_item = text(500, 30)
    rows = [(n, text(n, 60) + (" you idiot" if n < 20 else "")) for n in range(60)]
    rows += [
        (60, f"{text(20, 60)} again"),
        (61, f"{text(61, 40)} {benchmark_item}"),
        (62, f"{text(62, 40)} password=madeup1"),
    ]
    rows += [
        rows[30],
        *enumerate(EDGE_CASE_TEXTS[:-1], 70),
        (80, text(80, 30_000)),
        (None, text(81, 60)),
    ]
    labels = [(n, 1, int(n < 20)) for n in range(60)]
    input_dir = write_tables(
        spark, tmp_path, make_corpus(spark, rows), labels, [(1, benchmark_item)]
    )
    docs = original = reports.read_table(spark, input_dir, "documents")
    dropped_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, input_dir).write.parquet(f"{input_dir}/{name}")
        docs = spark.read.parquet(f"{input_dir}/{name}")
        assert docs.dtypes == original.dtypes
        dropped_counts.append(len(rows) - docs.count())
    assert dropped_counts == [20, 22, 23, 23]
    redacted = f"{text(62, 40)} password=[REDACTED]"
    assert docs.filter("doc_id = 62").select("text", "n_chars").collect() == [
        (redacted, len(redacted))
    ]
    packed = corpus_pipeline.run(spark, input_dir).filter("start = 0")
    assert [row.doc_id for row in collect_sorted_by_id(packed)] == [
        *range(20, 60),
        62,
        *range(70, 76),
        80,
        None,
    ]
