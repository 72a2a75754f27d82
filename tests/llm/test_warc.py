import gzip
import io
import random
from itertools import accumulate

import pytest

from starwright.llm.warc import quarantined_gaps, read_warc, write_warc
from starwright.llm.warc_records import compress_record, recover_records
from tests.llm.corpora import make_corpus


def record(payload, compressed):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    gzip_member = compress_record(headers, payload, 6)
    return gzip_member if compressed else gzip.decompress(gzip_member)


@pytest.mark.parametrize("compressed", [True, False])
def test_record_truncated_at_any_offset_does_not_affect_other_records(compressed):
    # The archives in this file are corrupted intentionally.
    first, middle, last = (
        record(payload, compressed)
        for payload in (b"first", b"middle " * 9, b"last " * 99)
    )
    for truncated_length in range(1, len(middle)):
        data = first + middle[:truncated_length] + last
        segments = list(recover_records(io.BytesIO(data), 0, len(data)))
        assert [
            warc_record.payload
            for segment in segments
            for warc_record in segment.records
        ] == [b"first", b"last " * 99]
        assert [(gap.start, gap.end) for gap in segments if gap.problem] == [
            (len(first), len(first) + truncated_length)
        ]


@pytest.mark.parametrize("split_bytes", [10**6, 2500, None])
def test_corrupt_archive_recovery_is_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    expected_gaps = []
    input_dir = tmp_path / "crawl 100%"
    input_dir.mkdir()
    nested_records = record(b"inner", False) * 30
    for filename, compressed in (("a.warc", False), ("b.warc.gz", True)):
        corrupt_record = bytearray(record(b"some payload that is hit", compressed))
        corrupt_record[-12] ^= 1
        valid_records = [
            record(payload, compressed) for payload in (b"one", nested_records, b"")
        ]
        parts = [
            b"junk",
            valid_records[0],
            corrupt_record,
            valid_records[1],
            random.Random(0).randbytes(9000),
            valid_records[2],
            valid_records[0][:-5],
        ]
        (input_dir / filename).write_bytes(b"".join(parts))
        offsets = list(accumulate(map(len, parts), initial=0))
        expected_gaps += [(filename, offsets[n], offsets[n + 1]) for n in (0, 2, 4, 6)]
    (input_dir / "empty.warc").touch()
    segments_df = read_warc(spark, str(input_dir), split_bytes)
    records = segments_df.filter("problem IS NULL").collect()
    assert [row.payload for row in sorted(records, key=lambda row: row[:2])] == [
        b"one",
        nested_records,
        b"",
    ] * 2
    gaps = sorted(quarantined_gaps(segments_df).collect())
    assert [
        (gap.file.rsplit("/", 1)[1], gap.start, gap.end) for gap in gaps
    ] == expected_gaps
    errors = [gap.problem for gap in gaps[1::2]]
    assert errors == [
        "wrong block digest",
        "bad length",
        "corrupt member",
        "truncated member",
    ]


@pytest.mark.parametrize("level, split_bytes", [(6, None), (0, 400)])
def test_corrupt_record_does_not_affect_others_in_same_gzip_member(
    spark, tmp_path, level, split_bytes
):
    # Corrupt the second record. At compression level 0, the other records also appear as plain text in the gzip member.
    uncompressed = b"".join(
        record(payload, False) for payload in (b"one", b"two", b"three")
    ).replace(b"two", b"owt")
    gzip_member = gzip.compress(uncompressed, level)
    (tmp_path / "a.warc.gz").write_bytes(gzip_member + record(b"four", True))
    segments_df = read_warc(spark, str(tmp_path), split_bytes)
    assert sorted(
        row.payload for row in segments_df.filter("problem IS NULL").collect()
    ) == [b"four", b"one", b"three"]
    assert quarantined_gaps(segments_df).drop("file").collect() == [
        (0, len(gzip_member), "wrong block digest")
    ]


def test_archives_round_trip_through_hadoop_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri()
    )
    pages_df = spark.range(3).selectExpr(
        "id AS page_id", "'http://example.test' AS url", "repeat('x', int(id)) AS html"
    )
    output_dir = "viewfs://archives/crawl/out"
    write_warc(pages_df, output_dir)
    assert sorted(row.payload for row in read_warc(spark, output_dir).collect()) == [
        b"",
        b"x",
        b"xx",
    ]


def test_oversized_records_are_quarantined():
    for data in (record(b"x" * 5000, True), record(b"x" * 5000, False)):
        assert [
            bool(segment.problem)
            for segment in recover_records(
                io.BytesIO(data), 0, len(data), max_bytes=1000
            )
        ] == [True]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    edge_case_html = "\r\n\r\nWARC/1.1\r\n\x00\U0001f600"
    large_html = "x" * (17 << 20)
    rows = [
        (4, edge_case_html),
        (2, edge_case_html),
        (2, edge_case_html),
        (9, edge_case_html),
        (5, None),
        (6, ""),
        (7, large_html),
        (None, edge_case_html),
    ]
    pages_df = make_corpus(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    pages_df = pages_df.selectExpr(
        "*", "IF(page_id = 5, NULL, 'http://example.test/a b\\r\\nX: y') AS url"
    )
    write_warc(pages_df, str(tmp_path / "out"), min_revisit_bytes=1)
    records = read_warc(spark, str(tmp_path / "out")).collect()
    page_id_by_record_id = {
        row.headers["warc-record-id"]: row.headers.get("warc-page-id")
        for row in records
    }
    actual_pages = [
        (
            row.headers.get("warc-page-id", ""),
            page_id_by_record_id.get(row.headers.get("warc-refers-to")),
            row.payload,
        )
        for row in records
    ]
    expected_payload = edge_case_html.encode()
    assert sorted(actual_pages, key=lambda page: page[0]) == [
        ("", None, expected_payload),
        *[("2", None, expected_payload)] * 2,
        ("4", "2", b""),
        ("5", None, b""),
        ("6", None, b""),
        ("7", None, large_html.encode()),
        ("9", "2", b""),
    ]
    assert {row.headers["warc-target-uri"] for row in records} == {
        "about:blank",
        "http://example.test/a%20b%0D%0AX:%20y",
    }
    uncompressed = b"".join(
        gzip.decompress(part_file.read_bytes())
        for part_file in (tmp_path / "out").glob("*.warc.gz")
    )
    assert uncompressed.count(b"WARC-Type: ") == len(rows)
