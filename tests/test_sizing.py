"""Test that task count scales with input size while task size stays bounded."""

from contextlib import ExitStack

import pytest

from starwright.operators import sizing
from starwright.plans import network
from starwright.session import shuffle_partitions
from tests.catalogs import crews_as_exports, write_exports


def test_restores_config_after_last_overlapping_context_exits(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    original_conf = spark.conf.getAll
    with ExitStack() as first_context:
        first_context.enter_context(
            sizing.sized_for_rows(spark, 50 * sizing.ROWS_PER_TASK)
        )
        with pytest.raises(InterruptedError), sizing.sized_for_rows(
            spark, 20 * sizing.ROWS_PER_TASK
        ):
            first_context.close()
            assert shuffle_partitions(spark) == 50
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
            raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_file_sizing_handles_special_characters_in_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 1)
    input_dir = tmp_path / "é 100% a+b"
    spark.range(10).write.parquet(str(input_dir))
    with sizing.sized_for_files(spark.read.parquet(str(input_dir))):
        assert shuffle_partitions(spark) == sum(
            part_file.stat().st_size for part_file in input_dir.glob("part-*")
        )


def test_task_count_scales_with_title_pairs(spark, tmp_path, monkeypatch, widest_stage):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 40)
    input_dir = write_exports(
        tmp_path, **crews_as_exports({f"t{i}": list("abcd") for i in range(20)})
    )
    title_pairs = []
    assert (
        widest_stage(
            lambda: title_pairs.extend(
                network.titles_with_shared_crew(spark, input_dir).collect()
            )
        )
        >= 19
    )
    assert len(title_pairs) == 190
