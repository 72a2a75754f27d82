from starwright.movies.tables import DIM_GENRE
from starwright.operators import sizing
from starwright.operators.loading import load_tables


def test_key_check_parallelism_scales_with_file_size(
    spark, warehouse, tmp_path, monkeypatch, configure, widest_stage
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 8_000)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = str(tmp_path / "genres")
    spark.range(0, 30_000, numPartitions=2).selectExpr(
        "xxhash64(id) AS genre_id", "'a' genre_name"
    ).write.parquet(path)
    assert (
        widest_stage(
            lambda: load_tables(
                warehouse, {DIM_GENRE: spark.read.parquet(path)}, "first"
            )
        )
        >= 30
    )
    assert warehouse.read(DIM_GENRE).count() == 30_000
