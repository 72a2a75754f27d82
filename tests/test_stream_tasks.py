from pyspark.sql import functions as F

from starwright.operators import sizing
from starwright.streaming import ingest
from tests.catalogs import crews_as_exports, write_exports


def test_large_credit_file_is_split_across_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 8_000)
    crews = {f"t{i}": [f"p{j}" for j in range(100)] for i in range(100)}
    input_dir = write_exports(tmp_path / "input", **crews_as_exports(crews))
    status_df = ingest.stream_credit_load(
        spark, input_dir, warehouse.database, warehouse.location
    )

    assert status_df.filter("status = 'loaded'").count() == 10_000
    file_names_df = warehouse.read(ingest.BRIDGE_MOVIE_PRINCIPALS).select(
        F.input_file_name().alias("file")
    )
    assert (
        max(
            row_count
            for _, row_count in file_names_df.groupBy("file").count().collect()
        )
        < 2_500
    )
