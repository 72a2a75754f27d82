"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the previous stage's output, and all but the last preserve the input columns regardless of their
names. Texts are never truncated. Null text is treated as empty, nulls in any column are preserved, and empty input
produces empty output. Duplicate rows are treated identically, and the second stage keeps only one of them.
`sf_dir` is the directory containing the documents, labels and benchmark tables.

    spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from starwright.llm.decontamination import drop_contaminated
from starwright.llm.near_duplicates import drop_near_duplicates
from starwright.llm.packing import chunk_documents, pack_chunks
from starwright.llm.reports import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_table,
    fit_toxicity_model,
)
from starwright.llm.secrets import redact_secrets
from starwright.session import get_session
from starwright.sources import files
from starwright.sources.scratch import scratch_path

_INPUT_TABLES = ("documents", "labels", "benchmark")

_log = logging.getLogger(__name__)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels. Keeps all rows if none are labelled toxic."""
    return fit_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Keeps all rows if the benchmark is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` where the text changes. Keeps all rows."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and sequence position. Empty text yields one token."""
    return pack_chunks(chunk_documents(docs, PACKING_TOKENIZER, END_OF_DOCUMENT_ID))


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("secrets", with_secrets_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline stages in order, writing each stage's output as Parquet and reading it back.

    Outputs go under `output_dir` if given, otherwise to the shared scratch directory. With `output_dir`, a rerun on the
    same input files resumes after the last completed stage. Existing output is never overwritten or deleted.
    """
    if output_dir is None:
        run_dir = scratch_path(spark, "pipeline")
    else:
        input_paths = [f"{sf_dir}/{name}.parquet" for name in _INPUT_TABLES]
        run_dir = f"{output_dir}/{files.fingerprint(spark, input_paths)}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = f"{run_dir}/{name}.finished"
        if not files.exists(spark, marker_path):
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{attempt_id}")
            files.create_text_atomically(spark, marker_path, attempt_id)
        output_path = f"{run_dir}/{files.read_text(spark, marker_path)}"
        _log.info("The result of %s is in %s", name, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir",
        help="the folder with the documents, their labels and the benchmark",
    )
    parser.add_argument(
        "output_dir", help="the folder under which each stage's result is kept"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    run(get_session(), args.input_dir, args.output_dir)


if __name__ == "__main__":
    main()
