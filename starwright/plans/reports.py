"""Jobs that run the predefined analyses and ad hoc SQL queries.

When given a `database`, a job reads from that warehouse and does not need an input directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.movies import analyses
from starwright.movies.analyses import ANALYSES
from starwright.movies.star import star_from_exports, open_star
from starwright.operators.frames import from_records, union_labelled
from starwright.operators.reports import resolve_selection, series_path, write_report
from starwright.session import map_concurrently
from starwright.sources.csv import publish_csv
from starwright.sources.scratch import scratch_path

WELL_VOTED_BY_TYPE_AND_GENRE_SQL = """
    SELECT title_type, genre_name, count(*) AS link_count, avg(average_rating) AS average_rating,
           max(titles.average_rating) AS best_rating, sum(num_votes) AS num_votes
    FROM titles
    JOIN bridge_movie_genres USING (movie_id)
    JOIN dim_genre USING (genre_id)
    WHERE num_votes >= 100 AND average_rating IS NOT NULL
    GROUP BY title_type, genre_name
    HAVING count(*) >= 3
"""

FACTS_WITH_TITLE_AND_DATE_SQL = """
    SELECT *, NULL AS note
    FROM fact_movie_data AS fact
    JOIN dim_movie ON fact.movie_id = dim_movie.movie_id
    JOIN dim_date ON fact.date_key = dim_date.date_key
"""

_BATCH_SCHEMA = (
    "task int, group_value string, average_rating double, average_runtime bigint"
)


def rating_by_genre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Analysis 1: rank genres by mean rating."""
    return analyses.RATING_BY_GENRE.ranked(star_from_exports(spark, input_dir))


def rating_by_release_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Analysis 2: rank release years by mean rating, including the null year."""
    return analyses.RATING_BY_RELEASE_YEAR.ranked(star_from_exports(spark, input_dir))


def runtime_rating_by_genre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Analysis 3: compute the mean rating and mean runtime per genre."""
    return analyses.RUNTIME_RATING_BY_GENRE.result(star_from_exports(spark, input_dir))


def rating_by_birth_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Analysis 4: compute the mean rating by cast and crew birth year, counting a title once per credit."""
    return analyses.RATING_BY_BIRTH_YEAR.ranked(star_from_exports(spark, input_dir))


def runtime_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Analysis 5: compute the mean runtime and mean rating per release year."""
    return analyses.RUNTIME_TREND.ranked(star_from_exports(spark, input_dir))


def report_batch(
    spark: SparkSession,
    input_dir: str | None,
    tasks: Sequence[str] = ("all",),
    output_dir: str | None = None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write the results and chart series of the selected analyses concurrently, and return the union of the results."""
    output_dir = output_dir or scratch_path(spark, "reports")
    star = open_star(spark, input_dir, database, location)

    def run_analysis(task: int) -> DataFrame:
        group_col = ANALYSES[task].group
        result = write_report(star, ANALYSES[task], output_dir)
        return result.withColumn("group_value", F.col(group_col).cast("string")).drop(
            group_col
        )

    results = map_concurrently(
        spark,
        run_analysis,
        (t for t in resolve_selection(tasks, ANALYSES) if t in ANALYSES),
    )
    empty_df = from_records(spark, [], _BATCH_SCHEMA)
    return (
        empty_df.unionByName(union_labelled(results, "task"), allowMissingColumns=True)
        if results
        else empty_df
    )


def report_selected_tasks(
    spark: SparkSession,
    input_dir: str | None,
    tasks: Sequence[str] = ("4", "9", "1"),
    output_dir: str | None = None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run the selected analyses sequentially in the given order, skipping unknown ones, and return a run log."""
    output_dir = output_dir or scratch_path(spark, "reports")
    star = open_star(spark, input_dir, database, location)
    run_log = []
    for position, task in enumerate(resolve_selection(tasks, ANALYSES), start=1):
        entry = {"position": position, "task": task, "status": "unknown"}
        if task in ANALYSES:
            entry |= {
                "status": "written",
                "row_count": write_report(star, ANALYSES[task], output_dir).count(),
            }
        run_log.append(entry)
    return from_records(
        spark, run_log, "position int, task int, status string, row_count bigint"
    )


def chart_series(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str | None = None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write the data points and labels of each analysis chart as CSV for plotting tools, and return them."""
    output_dir = output_dir or scratch_path(spark, "charts")
    star = open_star(spark, input_dir, database, location)

    def write_series(task: int) -> DataFrame:
        analysis = ANALYSES[task]
        series = publish_csv(
            analysis.series(analysis.result(star)), series_path(analysis, output_dir)
        )
        return series.select("group_value", "x", "y", "label")

    chart_tasks = (task for task, analysis in ANALYSES.items() if analysis.chart)
    return union_labelled(map_concurrently(spark, write_series, chart_tasks), "task")


def sql_analysis(
    spark: SparkSession,
    input_dir: str | None,
    query: str = WELL_VOTED_BY_TYPE_AND_GENRE_SQL,
    output: str | None = None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the nine star schema tables and the `titles` view, and write the result as CSV."""
    result = open_star(spark, input_dir, database, location).sql(query)
    return publish_csv(result, output or scratch_path(spark, "analysis"))


def export_sql_result(
    spark: SparkSession,
    input_dir: str | None,
    query: str = FACTS_WITH_TITLE_AND_DATE_SQL,
    output: str | None = None,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Export a query's full result as CSV. The default query returns every dated fact with all its title's columns.

    Duplicate column names get a numeric suffix, as in `movie_id_2`. Types that CSV does not support are written as
    strings.
    """
    return sql_analysis(spark, input_dir, query, output, database, location)
