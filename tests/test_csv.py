import csv
import io

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from starwright.plans import staging
from starwright.sources.csv import publish_csv, read_csv_text, write_csv
from starwright.sources.csv_lines import LINE_SCHEMA, parse_lines, read_lines
from tests.catalogs import write_files
from tests.comparing import assert_same_rows, read_csv_output

CELLS = (
    st.none()
    | st.sampled_from(["\\N", "NULL", "NA"])
    | st.text(',"\\\n\r\t #\0\ufeffaé😀', max_size=6)
)


@given(st.lists(st.tuples(CELLS, CELLS), min_size=150, max_size=250))
@example([('"\0', '\0"'), ("\0\0,", '""')])
def test_arbitrary_text_round_trips(spark, tmp_path, rows):
    published_df = publish_csv(
        spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out")
    )
    assert_same_rows(published_df.collect(), [(a or None, b or None) for a, b in rows])


def test_typed_values_and_single_column_nulls_round_trip(spark, tmp_path):
    typed_df = spark.sql("""
        SELECT true AS `a.flag`, 1e7 AS `max(x)`, timestamp'2026-01-01 00:00:00.000001Z' AS instant,
               date'2026-01-02' AS day, array('a', 'b,c') AS list
        """)
    assert (
        publish_csv(typed_df, str(tmp_path / "typed")).collect() == typed_df.collect()
    )
    single_column_df = spark.createDataFrame([(None,), (1,)], "x int")
    assert_same_rows(
        publish_csv(single_column_df, str(tmp_path / "lone")).collect(),
        single_column_df.collect(),
    )


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_duplicate_column_names_and_non_csv_types_round_trip(spark, tmp_path):
    query = """
        SELECT 1 AS id, 2 AS ID, 3 AS id_2, NULL AS note, unhex(repeat('00FF', 50)) AS blob, array(NULL) AS nulls,
               INTERVAL 2 DAYS AS span
    """
    published_df = publish_csv(spark.sql(query), str(tmp_path))
    assert (
        read_csv_output(tmp_path)[0]
        == published_df.columns
        == ["id", "ID_3", "id_2", "note", "blob", "nulls", "span"]
    )
    assert published_df.collect() == [
        (1, 2, 3, None, b"\x00\xff" * 50, [None], "INTERVAL '2' DAY")
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "notes",
    [['a, "b"'], ["a\nb", "#", '"\r\n\r\n",\\', "\r", " x ", "line\n" * 400, "😀\n"]],
)
def test_large_file_is_split_despite_quoted_and_multiline_fields(
    spark, tmp_path, configure, caplog, notes, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1501",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rows = [
        (str(n), notes[n % len(notes)] if n % 9 == 0 else "plain", n)
        for n in range(1, 500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("n", "note", "unused"), *rows]
    )
    input_dir = write_files(tmp_path, {"big.csv": buffer.getvalue()})
    assert (
        read_csv_text(spark, input_dir, ["n"])
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )
    assert_same_rows(
        read_csv_text(spark, input_dir, ["n", "note"], "position").collect(), rows
    )
    assert "one task" not in caplog.text


@pytest.mark.parametrize("notes", [['5" disk', "x"], ['5" disk', "x", '8" disk']])
def test_unescaped_quotes_do_not_merge_records(spark, tmp_path, notes):
    input_dir = write_files(
        tmp_path, {"a.csv": "n,note\n" + "".join(f"1,{note}\n" for note in notes)}
    )
    assert [
        row.note for row in read_csv_text(spark, input_dir, ["note"]).collect()
    ] == notes


def test_multiline_files_preserve_row_order_and_require_matching_headers(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path, {"1.csv": 'a,b\n"x\ny",1\n\n', "2.csv": '"a",b\n,2'}
    )
    assert sorted(
        read_csv_text(spark, input_dir, ["b", "a"], "position").collect()
    ) == [("1", "x\ny", 1), ("2", None, 2)]
    with pytest.raises(ValueError, match="different headers"):
        read_csv_text(spark, write_files(tmp_path, {"3.csv": "b,a\n"}), ["a"])


def test_missing_column_error_includes_column_name(spark, tiny_csv_dir):
    with pytest.raises(ValueError, match="no column colour"):
        read_csv_text(spark, f"{tiny_csv_dir}/genres.csv", ["genre_id", "colour"])


@given(
    st.lists(
        st.tuples(*[st.text(',"\\ aé😀', max_size=5)] * 2), min_size=100, max_size=200
    ),
    st.booleans(),
)
def test_line_parser_parses_csv_writer_output(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows([("a", "b"), *records])
    lines = [
        ("file", line_no, line)
        for line_no, line in enumerate(buffer.getvalue().splitlines(), start=1)
    ]
    parsed = (
        parse_lines(spark.createDataFrame(lines, LINE_SCHEMA), ["b", "absent", "a"])
        .orderBy("line_no")
        .collect()
    )
    assert [(row.a, row.b, row.absent) for row in parsed[1:]] == [
        (a or None, b or None, None) for a, b in records
    ]


def test_long_lines_are_parsed_without_truncation(spark):
    long_field = 'a ""b"", ' * 50_000
    lines = [
        ("file", 1, "a,b"),
        ("file", 2, f'"{long_field}",x'),
        ("file", 3, f'"{long_field},x'),
        ("file", 4, '"",' * 50_000),
    ]
    parsed = (
        parse_lines(spark.createDataFrame(lines, LINE_SCHEMA), ["a"])
        .orderBy("line_no")
        .collect()
    )
    assert [row.line_kind for row in parsed] == [
        "skipped",
        "record",
        "malformed",
        "malformed",
    ]
    assert parsed[1].a == long_field.replace('""', '"')


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "" if line_no % 10 == 0 else f"line {line_no}" for line_no in range(1, 1_000)
    ]
    input_dir = write_files(
        tmp_path, {"a b+c.csv": "\n".join(lines), "short.csv": "one\r\ntwo\r\n"}
    )
    expected = [
        ("a b+c.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(
        read_lines(spark, input_dir).collect(),
        [*expected, ("short.csv", 1, "one"), ("short.csv", 2, "two")],
    )


def test_star_schema_is_staged_from_csv_exports_and_overwritten_on_rerun(
    spark, tiny_csv_dir, tmp_path
):
    staging.build_star(spark, tiny_csv_dir, str(tmp_path / "star"))
    staging.build_star(spark, tiny_csv_dir, str(tmp_path / "star"), year_extension=1)

    assert len(list((tmp_path / "star").iterdir())) == 9
    assert [
        year for year, _ in read_csv_output(tmp_path / "star/dim_date.csv")[1]
    ] == list(map(str, range(1999, 2004)))
    facts = read_csv_output(tmp_path / "star/fact_movie_data.csv")[1]
    assert sorted(fact[:2] for fact in facts) == [
        ["1", "m3"],
        ["2", "m1"],
        ["3", "m2"],
        ["4", "m4"],
    ]
    titles = read_csv_output(tmp_path / "star/dim_movie.csv")[1]
    assert ["m1", "movie", "Echo", "Echo", "True", "2000", "", "103"] in titles


def test_negative_year_extension_is_rejected_before_writing(
    spark, sample_dir, tmp_path
):
    with pytest.raises(ValueError, match="must not be negative"):
        staging.build_star(spark, sample_dir, str(tmp_path), year_extension=-1)
    assert not list(tmp_path.iterdir())
