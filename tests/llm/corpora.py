"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extra column names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = (
    "row row_key score label features prediction rawPrediction words block node kept count tail start end length "
    "payload content piece ids spans seed item_id toxic offset a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "One two",
    "\U0001f600 \u00e9\u00a0x\u2003y \x00 \x1c\x85",
    "one",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words in which even short n-grams are unlikely to repeat."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pra sto tri vel wan zor \u00e9r \u00f1u".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def words_of(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def make_corpus(
    spark: SparkSession, rows: list[tuple[int | None, str | None]], partitions: int = 3
) -> DataFrame:
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], "string"),
        }
    )
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def make_numbered_corpus(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    return make_corpus(spark, list(enumerate(texts)), partitions)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def write_tables(spark, directory, docs, labels=(), benchmark_items=()):
    tables = {
        "documents": docs.withColumn("n_chars", F.length("text").cast("bigint")),
        "pages": docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html"),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{directory}/{name}.parquet")
    return str(directory)
