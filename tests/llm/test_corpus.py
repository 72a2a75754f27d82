import numpy as np
import pytest

from starwright.llm.corpus import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    apply_text_udf,
    prepare_workers,
)
from tests.llm.corpora import make_numbered_corpus


@pytest.mark.parametrize("own_bound", [None, "9m"])
def test_sets_default_batch_size_limit_unless_configured(spark, configure, own_bound):
    configure({ARROW_BATCH_BYTES_KEY: "9m"})
    if own_bound is None:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    prepare_workers(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == (own_bound or str(BATCH_BYTES))


def test_text_exceeding_batch_size_is_not_truncated(spark):
    lengths = [1, 2, 3 * BATCH_BYTES]
    length_col = apply_text_udf(
        lambda texts: np.array([len(text) for text in texts.to_pylist()]), "bigint"
    )
    result = make_numbered_corpus(
        spark, ["x" * length for length in lengths], partitions=1
    ).select(length_col)
    assert sorted(row[0] for row in result.collect()) == lengths
