"""Tests for recovery from lost shuffle output (e.g. executor failure) and interrupted pipeline runs."""

from collections import Counter

import pytest

import corpus_pipeline
from starwright.llm import reports
from tests.llm.corpora import make_numbered_corpus, write_tables


def collect_with_shuffle_loss(df):
    """Collect half of the partitions, discard all shuffle output, then collect the rest."""
    sc = df.sparkSession.sparkContext
    partitions = list(range(df.rdd.getNumPartitions()))
    assert len(partitions) > 1
    rows_before_loss = sc.runJob(df.rdd, list, partitions[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return rows_before_loss + sc.runJob(df.rdd, list, partitions[1::2])


@pytest.mark.parametrize(
    "job",
    [reports.repeated_passages, reports.packing_layout, reports.near_duplicate_classes],
)
def test_results_are_unchanged_after_shuffle_loss(spark, sample_dir, configure, job):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    result = job(spark, sample_dir)
    expected = Counter(result.collect())
    assert Counter(collect_with_shuffle_loss(result)) == expected


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def run_stage(spark, docs, input_dir):
            started_stages.append(name)
            increment_expr = (
                "raise_error('stopped on purpose')"
                if started_stages == ["first", "second"]
                else "1"
            )
            return docs.selectExpr(f"doc_id + bigint({increment_expr}) AS doc_id")

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    input_dir = write_tables(spark, tmp_path / "in", make_numbered_corpus(spark, ["a"]))
    output_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    assert corpus_pipeline.run(spark, input_dir, output_dir).collect() == [(2,)]
    assert started_stages == ["first", "second", "second"]

    reports.read_table(spark, input_dir, "documents").write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, input_dir, output_dir).collect() == [(2,), (2,)]
