import pytest

from starwright.movies.star import star_from_exports
from starwright.movies.tables import STAR_TABLES
from starwright.operators.reports import Analysis, write_report
from starwright.plans import reports
from tests.comparing import read_csv_output


@pytest.fixture(scope="module")
def written(spark, tiny_csv_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    reports.report_batch(spark, tiny_csv_dir, tasks=[], output_dir=str(output_dir))
    return output_dir


@pytest.mark.parametrize(
    ("number", "header", "rows"),
    [
        (1, "average_rating,genre_name", ["8.5,Drama", "7.5,Comedy"]),
        (2, "average_rating,start_year", ["8.5,2000", "7.0,", "6.0,2002"]),
        (
            3,
            "genre_name,average_rating,average_runtime",
            ["Comedy,7.5,103", "Drama,8.5,101"],
        ),
        (4, "birth_year,average_rating", [f"1950,{25 / 3}", "1960,9.0"]),
        (5, "start_year,average_rating,average_runtime", ["2000,8.5,101"]),
    ],
)
def test_report_has_expected_columns_and_row_order(written, number, header, rows):
    assert read_csv_output(written / f"{number}.csv") == (
        header.split(","),
        [row.split(",") for row in rows],
    )


def test_chart_series_include_labels_and_captions(written):
    header, bar_rows = read_csv_output(written / "1_chart.csv")
    assert header == [
        "group_value",
        "x",
        "y",
        "label",
        "kind",
        "title",
        "x_name",
        "y_name",
    ]
    assert bar_rows[0] == [
        "Drama",
        "Drama",
        "8.5",
        "",
        "bar",
        "Mean rating by genre",
        "Genre",
        "Mean rating",
    ]
    assert read_csv_output(written / "3_chart.csv")[1][0][:5] == [
        "Comedy",
        "103",
        "7.5",
        "Comedy",
        "scatter",
    ]
    assert read_csv_output(written / "5_chart.csv")[1][0][:5] == [
        "2000",
        "2000",
        "101.0",
        "8.50",
        "scatter",
    ]


def test_only_selected_reports_are_overwritten(spark, tiny_csv_dir, written, caplog):
    files_before = {
        number: set((written / f"{number}.csv").glob("part-*")) for number in (2, 5)
    }
    log_df = reports.report_selected_tasks(
        spark, tiny_csv_dir, ["7", "5"], str(written)
    )

    assert log_df.collect() == [(1, 7, "unknown", None), (2, 5, "written", 1)]
    assert "Skipping analysis 7" in caplog.text
    assert set((written / "2.csv").glob("part-*")) == files_before[2]
    assert set((written / "5.csv").glob("part-*")).isdisjoint(files_before[5])


def test_analysis_without_a_chart_writes_no_series(spark, tiny_csv_dir, tmp_path):
    analysis = Analysis(
        6,
        "Which genres are there?",
        "SELECT genre_name FROM dim_genre",
        group="genre_name",
    )
    write_report(star_from_exports(spark, tiny_csv_dir), analysis, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["6.csv"]


def test_custom_sql_can_query_all_star_tables(spark, tiny_csv_dir, tmp_path):
    query = " UNION ALL ".join(
        f"SELECT '{table.name}' AS name, count(*) FROM {table.name}"
        for table in STAR_TABLES
    )
    counts = dict(
        reports.sql_analysis(spark, tiny_csv_dir, query, str(tmp_path)).collect()
    )
    assert [counts[table.name] for table in STAR_TABLES] == [4, 3, 13, 3, 3, 5, 4, 3, 4]
