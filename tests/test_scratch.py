from types import SimpleNamespace

import pytest

from starwright.session import run_concurrently
from starwright.sources import files
from starwright.sources.scratch import materialize, scratch_path, short_lived_scratch


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "example")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_raises_on_cluster_without_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(stub_session, "example")


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_scratch(spark):
        [inner_df] = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert inner_df.count() == 1
    assert not any(files.exists(spark, path) for path in inner_df.inputFiles())
    assert outer_df.count() == 1
