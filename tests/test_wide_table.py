"""Test cast member aggregation and shuffles in the denormalized title table. All credits are synthetic."""

import re

import pytest

from starwright.movies import links
from starwright.operators import joins
from starwright.plain_sql import plain_sql
from starwright.plans import summaries
from tests.catalogs import crews_as_exports, title, write_exports
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_for(spark, configure, monkeypatch, capsys):
    """Disable auto-broadcast and provide a helper that checks the wide table against its SQL and returns its plan."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(summaries, "store", lambda df, _: df)

    def explain(input_dir):
        wide_df = summaries.title_wide_table(spark, input_dir)
        wide_df.explain()
        assert_matches_sql(wide_df, input_dir, plain_sql(summaries.title_wide_table))
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_tasks(monkeypatch):
    """Sample every row and lower the split threshold so a dozen credits trigger skew handling."""
    monkeypatch.setattr(joins, "_HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(links, "MAX_UNSPLIT_CREDITS", 10)


def get_person_shuffle_keys(plan):
    shuffle_keys = [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    return sorted(columns for columns in shuffle_keys if "person_id" in columns)


JOIN_SHUFFLE_KEYS = [["person_id", "_salt"]] * 2


def test_credit_deduplication_reuses_join_shuffle(awkward_dir, plan_for):
    assert get_person_shuffle_keys(plan_for(awkward_dir)) == JOIN_SHUFFLE_KEYS


def test_skewed_title_person_pair_is_aggregated_separately(
    tmp_path, plan_for, small_tasks
):
    crews = {"t1": ["p1"] * 50 + ["p2"], "t2": ["p1", "p3"]}
    plan = plan_for(write_exports(tmp_path, **crews_as_exports(crews)))
    assert "Union" in plan and get_person_shuffle_keys(plan) == [
        ["movie_id", "person_id"],
        *JOIN_SHUFFLE_KEYS,
    ]


def test_join_stays_splittable_when_hot_keys_exceed_salting_limit(
    tmp_path, plan_for, small_tasks
):
    crews = {f"t{i}": [f"p{j}" for j in range(40)] * 2 for i in range(6)}
    assert "REPARTITION" not in plan_for(
        write_exports(tmp_path, **crews_as_exports(crews))
    )


@pytest.mark.parametrize(("copies", "salted"), [(1, 32), (20, 32), (20, 1)])
def test_cast_summary_handles_edge_case_credits(
    spark, tmp_path, monkeypatch, small_tasks, copies, salted
):
    monkeypatch.setattr(joins, "_HOT_KEYS", salted)
    credits = [
        (1, "unplaced", None, "ann"),
        (2, "unplaced", 2**31 - 1, "bob"),
        (5, "tied", 1, "ann"),
        (4, "tied", 1, "bob"),
        (3, "tied", 2, "ann"),
        (6, "strangers", 1, "nobody"),
        (7, "strangers", 2, None),
        (8, "strangers", 3, ""),
        (9, "strangers", None, "ann"),
        (10, "nameless", -1, "blank"),
        (11, "nameless", 0, "ann"),
        (12, None, 1, "ann"),
        (13, "", 1, "ann"),
    ]
    movie_ids = ["unplaced", "tied", "strangers", "nameless", "uncredited", ""]
    input_dir = write_exports(
        tmp_path,
        movies=[title(tconst, i) for i, tconst in enumerate(movie_ids)],
        person_names=[("ann", "Ann"), ("bob", "Bob"), ("blank", ""), ("", "No id")],
        movie_principals=credits * copies,
    )
    cast_summary_df = summaries.title_wide_table(spark, input_dir).select(
        "movie_id", "person_count", "top_billed"
    )
    assert cast_summary_df.orderBy("movie_id").collect() == [
        (None, 0, None),
        ("nameless", 2, None),
        ("strangers", 1, "Ann"),
        ("tied", 2, "Bob"),
        ("uncredited", 0, None),
        ("unplaced", 2, "Bob"),
    ]
