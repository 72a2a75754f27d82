import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.toxicity import THRESHOLD, train_toxicity
from starwright.llm.toxicity_features import FEATURE_NAMES, Lexicon, features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    make_numbered_corpus,
    text,
)

# The toxic text in this file is synthetic; "grozz" represents an insult that is not in any word list.
ENDINGS = ("you idiot", "grozzling and grozzer", "", "", "", "", "", "")


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def extract_features(doc_text):
    empty_lexicon = Lexicon(*np.zeros((3, 0), np.int64))
    return dict(
        zip(
            FEATURE_NAMES,
            features(empty_lexicon, pa.array(["you", doc_text, "fool"]))[1].as_py(),
        )
    )


def test_surface_features():
    result = extract_features("YOU big 1 St0pid IDIOT!!")
    assert (
        result["insult_density"]
        == result["second_person_density"]
        == result["obfuscation_rate"]
        == 1 / 4
    )
    assert result["second_person_proximity"] == 1 / 3
    assert (
        result["capital_rate"] == 9 / 25
        and result["punctuation_rate"] == result["exclamation_rate"] == 2 / 25
    )
    assert (
        extract_features(
            "m0r0n, i.d.i.o.t \u201cfool\u201d loser.The scum$$$ but not clowning"
        )["insult_count"]
        == 5
    )
    assert not any(extract_features("").values())


def test_detects_predefined_and_learned_insults_in_unseen_texts(spark):
    texts = [
        f"{text(n, 20 + n % 41)} {ENDINGS[n % 8]}" for n in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n < 400 and n % 8 < 2)) for n in range(len(texts))] + [
        (0, 0),
        (2, None),
        (None, 1),
        (9999, 1),
    ]
    model = train_toxicity(
        make_numbered_corpus(spark, texts), make_labels(spark, labels)
    )
    toxic = [
        f"{text(1000, 40)} m0r0n",
        f"Grozzface {text(1001, 40)} grozzy",
        f"{text(1002, 50)} you fool " * 1000,
    ]
    clean = [text(1003, 40), text(1004, 50_000), *EDGE_CASE_TEXTS]
    docs_df = make_corpus(
        spark,
        [*enumerate(toxic + clean), (99, clean[0]), (99, clean[0]), (None, clean[0])],
    )
    scores = [row.score for row in collect_sorted_by_id(model.score(docs_df))]
    assert all(THRESHOLD <= score <= 1 for score in scores[:3]) and all(
        0 <= score < THRESHOLD for score in scores[3:]
    )
    filtered_df = model.drop_toxic(docs_df)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and collect_sorted_by_id(filtered_df) == collect_sorted_by_id(docs_df)[3:]
    )


@pytest.mark.parametrize(
    "labels, most, score",
    [([], 9, 0), ([(0, 0)], 9, 0), ([(0, 1)], 9, 1), ([(0, 0), (1, 1)], 0, 0)],
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(
    spark, labels, most, score
):
    docs_df = make_numbered_corpus(spark, EDGE_CASE_TEXTS)
    assert {
        row.score
        for row in train_toxicity(docs_df, make_labels(spark, labels), most)
        .score(docs_df)
        .collect()
    } == {score}


def test_equivalent_texts_with_conflicting_labels_score_one_half(spark):
    docs_df = make_numbered_corpus(spark, ["", None])
    model = train_toxicity(docs_df, make_labels(spark, [(0, 0), (1, 1)]))
    assert [row.score for row in model.score(docs_df).collect()] == [0.5] * 2
