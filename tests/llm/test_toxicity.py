import math
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import when

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.block_max import BlockMaxIndex, TermVectors
from tallyhouse.llm.toxicity import ToxicityModel, ToxicitySettings, score_toxicity
from tests.llm.support import (
    TOXIC_WORDS,
    TEXT_SCHEMA,
    by_id,
    make_toxic_text,
    make_text,
    count_shuffles,
    with_conflicting_columns,
)
from tests.support.frames import dataframes_equal

LABEL_SCHEMA = "doc_id bigint, toxic int"


def to_term_vectors(matrix):
    return TermVectors(
        lengths_to_offsets((matrix > 0).sum(axis=1)),
        matrix.nonzero()[1],
        matrix[matrix > 0],
    ).normalized()


def test_index_finds_exact_neighbours_and_skips_most_blocks():
    rng = np.random.default_rng(0)
    matrix = rng.random((3000, 60)) ** 4 * (rng.random((3000, 60)) < 0.04)
    matrix[1000:1020] = matrix[7] = np.eye(60)[0] + np.eye(60)[1]
    index = BlockMaxIndex(to_term_vectors(matrix), 60, block_rows=16)
    result = index.search(to_term_vectors(matrix[:300]), 5)

    unit_vectors = matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
    )
    cosines = np.rint(unit_vectors[:300] @ unit_vectors.T * 2**36) / 2**36
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :5]
    top_cosines = np.take_along_axis(cosines, nearest, axis=1)
    assert (
        np.allclose(result.cosines, top_cosines, atol=1e-10)
        and (result.examples == np.where(top_cosines > 0, nearest, -1)).all()
    )
    assert result.blocks_read < 0.25 * 300 * len(index.blocks)


def test_evidence_and_votes_match_brute_force(frame):
    texts = {
        doc_id: (
            make_toxic_text(doc_id, 15) if doc_id % 4 == 0 else make_text(doc_id, 15)
        )
        for doc_id in range(80)
    }
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(60)}
    settings = ToxicitySettings(neighbours=5, evidence=5, common_terms=10_000)
    results = by_id(
        score_toxicity(
            frame(TEXT_SCHEMA, texts.items()),
            frame(LABEL_SCHEMA, labels.items()),
            settings,
        )
    )

    terms = sorted({word for doc_id in labels for word in texts[doc_id].split()})
    counts = pd.DataFrame([Counter(text.split()) for text in texts.values()])[terms]
    tfidf = (
        ((1 + np.log(counts)) * np.log((1 + len(texts)) / counts.count()))
        .fillna(0)
        .to_numpy()
    )
    unit_vectors = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    for doc_id, cosines in enumerate(unit_vectors @ unit_vectors[:60].T):
        nearest = np.argsort(-cosines)[:5]
        assert results[doc_id].evidence == [
            (neighbour, pytest.approx(cosines[neighbour]), labels[neighbour])
            for neighbour in nearest
        ]
        vote_weights = cosines[nearest] / (1.05 - cosines[nearest])
        assert results[doc_id].vote == pytest.approx(
            vote_weights
            @ [labels[neighbour] for neighbour in nearest]
            / (vote_weights.sum() + 0.5)
        )


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).drop("evidence").toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.85
        and held_out.predicted[held_out.toxic == 0].mean() < 0.01
    )
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    labels_df = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    flipped_label = when(queries.is_held_out(), 1 - labels_df.toxic).otherwise(
        labels_df.toxic
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_dir}/documents.parquet")
    assert dataframes_equal(
        queries.toxicity_scores(spark, tiny_dir),
        queries.toxicity_scores(spark, str(tmp_path)),
    )


def test_fitted_model_filters_new_texts_without_shuffle(frame):
    train_df = frame(
        TEXT_SCHEMA,
        [(i, make_toxic_text(i) if i % 3 == 0 else make_text(i)) for i in range(150)],
    )
    model = ToxicityModel(
        train_df, frame(LABEL_SCHEMA, [(i, int(i % 3 == 0)) for i in range(150)])
    )
    posts_df = frame(
        "no int, body string",
        [(i, make_toxic_text(i) if i % 2 else make_text(i)) for i in range(1000, 2500)],
    )
    filtered_df = posts_df.coalesce(1).where(model.judge("body").predicted == 0)
    assert not count_shuffles(filtered_df)
    label_counts = Counter(
        "toxic" if post_id % 2 else "clean" for post_id in by_id(filtered_df)
    )
    assert label_counts["clean"] == 750 and label_counts["toxic"] < 0.01 * 750


def test_handles_edge_case_rows(frame):
    examples = {
        doc_id: make_toxic_text(doc_id) if doc_id % 3 == 0 else make_text(doc_id)
        for doc_id in range(150)
    }
    long_text = " ".join(f"filler{i}" for i in range(200_000))
    edge_cases = {
        200: None,
        201: "",
        202: "?!",
        203: long_text,
        204: f"{long_text} {' '.join(TOXIC_WORDS).upper()}",
        205: examples[3],
    }
    df = frame(
        TEXT_SCHEMA,
        [*examples.items(), *edge_cases.items(), (205, examples[3]), (None, "no id")],
    )
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in examples] + [
        (3, 1),
        (204, None),
        (None, 1),
        (999, 1),
        (200, 0),
    ]
    df = with_conflicting_columns(df, "toxic", "score", "word", "count")
    results = by_id(
        score_toxicity(
            df, frame(LABEL_SCHEMA, labels), ToxicitySettings(max_examples=120)
        )
    )
    assert [results[doc_id].predicted for doc_id in edge_cases] == [0, 0, 0, 0, 1, 1]
    assert (
        results[200][1:] == results[201][1:] == results[203][1:]
        and results[200].evidence == []
    )
    assert results[205][1:] == results[3][1:]
    assert (
        len({example.doc_id for row in results.values() for example in row.evidence})
        <= 120
    )


def test_empty_labels_predict_non_toxic_and_empty_documents_return_no_rows(frame):
    (row,) = score_toxicity(
        frame(TEXT_SCHEMA, [(1, make_toxic_text(1))]), frame(LABEL_SCHEMA, [])
    ).collect()
    assert (row.score, row.predicted) == (pytest.approx(1 / (1 + math.exp(4))), 0)
    assert (
        score_toxicity(frame(TEXT_SCHEMA, []), frame(LABEL_SCHEMA, [(1, 1)])).collect()
        == []
    )
