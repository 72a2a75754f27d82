"""A toxicity classifier: gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.arrays import reduce_segments, splitmix64_finalize
from starwright.llm.corpus import apply_text_udf, row_key, sanitized_text
from starwright.llm.shingles import shingle_hashes
from starwright.llm.toxicity_features import (
    BUCKET_BITS,
    CONFIDENCE_LEVELS,
    MAX_EVIDENCE,
    Lexicon,
    NormalizedTextBatch,
    wilson_lower_bound,
    features,
)
from starwright.llm.words import slices
from starwright.sources.scratch import materialize, materialize_with_metrics

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 200_000

# Hold out one in N examples from training for calibration.
_CALIBRATION_ONE_IN = 4
_EXAMPLES_PER_TASK = 25_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. If trained on fewer than two classes, it has no trees and predicts `base_rate`."""

    base_rate: float
    lexicon: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each input row. The score depends only on the text.

        Null texts are scored as empty, and identical texts get the same score. Texts are never truncated, other columns
        are ignored, and empty input returns no rows.
        """
        return self._scored(docs).select("row.doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, preserving all columns."""
        return self._scored(docs).filter(F.col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        row = F.struct("*").alias("row")
        if self.trees is None:
            return docs.select(row, F.lit(self.base_rate).alias("score"))
        return self.calibration.transform(
            self.trees.transform(docs.select(row, _build_feature_vector(self.lexicon)))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 16,
) -> ToxicityModel:
    """Train a classifier on `docs` joined to `labels` by `doc_id`. A nonzero `toxic` value is the positive class.

    At most `max_training_rows` labels are used, sampled by a hash of the ID. Labels with a null in either column are
    ignored, and conflicting labels resolve to toxic. Near duplicates with the same label usually count as one example,
    so that a heavily duplicated text does not bias the lexicon toward all its words. Empty texts are valid examples.
    """
    selected, metrics = materialize_with_metrics(
        _select_training_examples(docs, labels, max_training_rows),
        "chosen",
        count=F.count("*"),
        base_rate=F.avg("label"),
    )
    base_rate = metrics["base_rate"] or 0.0
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)
    texts = docs.select(row_key(docs).alias("row_key"), "text").join(
        F.broadcast(selected), "row_key"
    )
    lexicon = docs.sparkSession.sparkContext.broadcast(_learn_lexicon(texts))
    is_calibration = F.pmod(F.xxhash64("row_key"), F.lit(_CALIBRATION_ONE_IN)) == 0
    examples = texts.select(
        "label",
        is_calibration.alias("calibrates"),
        _build_feature_vector(lexicon, F.col("label")),
    )
    examples = materialize(examples, "examples").coalesce(
        metrics["count"] // _EXAMPLES_PER_TASK + 1
    )
    training_set = examples.filter("NOT calibrates")
    calibration_set = examples.filter("calibrates")
    # If either split is missing a class, use all examples for both training and calibration.
    if examples.select("label", "calibrates").distinct().count() < 4:
        training_set = calibration_set = examples
    gbt_model = GBTClassifier(
        maxIter=num_trees, maxDepth=3, maxBins=128, stepSize=0.3, seed=0
    ).fit(training_set)
    isotonic = IsotonicRegression(
        featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
    )
    return ToxicityModel(
        base_rate,
        lexicon,
        gbt_model,
        isotonic.fit(gbt_model.transform(calibration_set)),
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `row_key` and `label` for up to `max_rows` documents, one per label and near-duplicate group."""
    label = F.max(F.col("toxic").cast("boolean").cast("int")).alias("label")
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(label)
    sample = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled = docs.select("doc_id", "text", row_key(docs).alias("row_key")).join(
        F.broadcast(sample), "doc_id"
    )
    hashed = labelled.select(
        "label",
        "row_key",
        apply_text_udf(_near_duplicate_hash, "bigint").alias("family"),
    )
    representatives = hashed.groupBy("label", "family").agg(
        F.min("row_key").alias("row_key")
    )
    return (
        representatives.groupBy("row_key.doc_id", "label")
        .agg(F.min("row_key").alias("row_key"))
        .drop("doc_id")
    )


def _near_duplicate_hash(texts: pa.Array) -> np.ndarray:
    """Combine two MinHash values into a single hash that near duplicates are likely to share."""
    hashes, offsets = shingle_hashes(texts, 5)
    return sum(
        reduce_segments(np.minimum, permutation, offsets)
        for permutation in (hashes, splitmix64_finalize(hashes))
    ).view(np.int64)


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << BUCKET_BITS, 2), np.int32)
        for batch in batches:
            for batch_slice in slices(batch["text"]):
                pairs, evidence = NormalizedTextBatch(
                    batch["text"][batch_slice]
                ).evidence()
                labels = batch["label"][batch_slice].to_numpy()[pairs & 0xFFFFFFFF]
                np.add.at(counts.ravel(), 2 * (pairs >> 32) + labels, evidence)
        totals = counts[:, 0] + counts[:, 1]
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            [nonempty_buckets, counts[nonempty_buckets, 1], totals[nonempty_buckets]],
            names=["cell", "toxic", "total"],
        )

    texts = examples.select(sanitized_text().alias("text"), "label")
    counts = texts.mapInArrow(
        count_partition, "cell bigint, toxic int, total int"
    ).groupBy("cell")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    # Keep any bucket that can reach the lowest confidence level, even if only when leave-one-out encoding excludes a
    # non-toxic example.
    max_confidence = wilson_lower_bound(
        F.col("toxic"), F.greatest("toxic", F.col("total") - MAX_EVIDENCE)
    )
    lexicon_table = (
        counts.filter(max_confidence >= CONFIDENCE_LEVELS[0]).toArrow().sort_by("cell")
    )
    return Lexicon(*(column.to_numpy() for column in lexicon_table.columns))


def _build_feature_vector(lexicon: Broadcast, *label: Column) -> Column:
    values = apply_text_udf(
        lambda *columns: features(lexicon.value, *columns), "array<double>", *label
    )
    return array_to_vector(values).alias("features")
