"""Row-level reports for each corpus operator, run on an input directory's tables. Long values are reported as digests.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and
`pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.decontamination import leaks_by_document
from starwright.llm.near_duplicates import classify_near_duplicates
from starwright.llm.packing import chunk_documents, pack_chunks
from starwright.llm.repetition import apply_repetition_rules
from starwright.llm.resampling import resample
from starwright.llm.secrets import SECRET_PATTERNS, secrets_by_document
from starwright.llm.substrings import remove_repeated_passages
from starwright.llm.token_counts import count_tokens
from starwright.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from starwright.llm.warc import read_warc, write_warc
from starwright.operators.joins import broadcast_if_small, splittable_join
from starwright.sources.scratch import materialize_with_metrics, scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose toxicity labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> ToxicityModel:
    return train_toxicity(
        docs, read_table(spark, input_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's calibrated toxicity score, using a model trained without the held-out labels."""
    docs = read_table(spark, input_dir, "documents")
    scores = fit_toxicity_model(spark, docs, input_dir).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def warc_round_trip(
    spark: SparkSession, input_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC with payload deduplication, then read them back and report one row per page."""
    archive_dir = output or scratch_path(spark, "archives")
    write_warc(read_table(spark, input_dir, "pages"), archive_dir)
    headers = F.col("headers")
    parsed = read_warc(spark, archive_dir).select(
        "problem",
        headers["warc-page-id"].cast("bigint").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "holder"
        ),
        F.length("payload").cast("bigint").alias("stored_bytes"),
    )
    records, metrics = materialize_with_metrics(
        parsed, "records", gaps=F.count("problem")
    )
    if metrics["gaps"]:
        raise OSError(
            f"The archives just written to {archive_dir} are unreadable in {metrics['gaps']} places"
        )
    responses = records.filter("record_type = 'response'").groupBy("holder")
    responses = responses.agg(
        F.min("page_id").alias("response"), F.min("stored_bytes").alias("payload_bytes")
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response")).alias(
        "refers_to"
    )
    resolved = splittable_join(records, responses, "holder", "left")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of strong (standalone) matches."""
    strong_kinds = [pattern.name for pattern in SECRET_PATTERNS if pattern.strong]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return secrets_by_document(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample documents towards those labelled high quality, using the positive label rate as the sample fraction."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, input_dir, "labels")
    target_docs = docs.join(
        broadcast_if_small(labels.filter("quality = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    sample_fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return resample(docs, target_docs, round(sample_fraction * docs.count()))


def token_counts(spark: SparkSession, input_dir: str, limit: int = 512) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds `limit` tokens."""
    counts = count_tokens(read_table(spark, input_dir, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, input_dir, "documents")
    return classify_near_duplicates(docs, shingle_words=3, similarity=0.85).drop(
        "row_key"
    )


def packing_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = chunk_documents(
        read_table(spark, input_dir, "documents"), PACKING_TOKENIZER, END_OF_DOCUMENT_ID
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark text, and the amount of overlap."""
    return leaks_by_document(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate 35-word passages and report each document's removed word count and a digest of its remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, input_dir, "documents"), window_words=35
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repetition_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document passes the length and repetition filters, with the underlying metrics."""
    results = apply_repetition_rules(read_table(spark, input_dir, "documents"))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    reordered = results.select(
        *leading_columns, *results.drop(*leading_columns).columns
    )
    return reordered.withColumn("failed_rules", F.concat_ws(",", "failed_rules"))
