import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries, segmentation
from tallyhouse.llm.lattice import Vocabulary
from tests.llm.support import TEXT_SCHEMA, make_text, with_conflicting_columns
from tests.support.frames import dataframes_equal, collect_sorted


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], segmentation.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return Vocabulary(model_path, alpha=0.1)


def enumerate_segmentations(model, vocabulary, text):
    """Map every possible segmentation of the text, as a tuple of piece IDs, to its probability."""

    def segment(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (piece_id := model.piece_to_id(suffix[:length])) != model.unk_id():
                yield from (
                    (piece_id, *remaining_ids)
                    for remaining_ids in segment(suffix[length:])
                )

    weights = {
        ids: math.exp(vocabulary.log_weights[list(ids)].sum())
        for ids in segment(model.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw(vocabulary, text, num_samples, times):
    batch = pa.record_batch(
        {"doc_id": range(times), "text": [text.encode()] * times, "seed": range(times)}
    )
    samples_pdf = segmentation.sample_batch(vocabulary, batch, num_samples).to_pandas()
    return samples_pdf.assign(ids=samples_pdf.ids.map(tuple))


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    model, vocabulary
):
    probabilities = enumerate_segmentations(model, vocabulary, "the  in.")
    samples_pdf = draw(vocabulary, "the  in.", len(probabilities) + 5, times=1)
    assert sorted(samples_pdf.ids) == sorted(probabilities)
    assert np.allclose(
        np.exp(samples_pdf.log_prob), [probabilities[ids] for ids in samples_pdf.ids]
    )
    assert (
        samples_pdf.perturbed_score.is_monotonic_decreasing
        and (samples_pdf.log_inclusion == 0).all()
    )


def test_sampling_is_probability_weighted_without_replacement(model, vocabulary):
    num_trials = 8000
    probabilities = enumerate_segmentations(model, vocabulary, "an it")
    samples_pdf = draw(vocabulary, "an it", 3, num_trials)
    assert not samples_pdf.duplicated(["doc_id", "ids"]).any()

    noise = np.random.default_rng(0).gumbel(size=(200_000, len(probabilities)))
    ranked = np.argsort(-np.log(list(probabilities.values())) - noise, axis=1)
    for rank in range(3):
        observed = Counter(samples_pdf.ids[samples_pdf.sample_no == rank + 1])
        expected = np.bincount(ranked[:, rank]) / len(ranked)
        assert np.allclose(
            [observed[ids] / num_trials for ids in probabilities], expected, atol=0.015
        )

    estimates = (
        np.exp(samples_pdf.log_prob - samples_pdf.log_inclusion)
        .groupby(samples_pdf.ids)
        .sum()
        / num_trials
    )
    assert estimates.to_dict() == pytest.approx(probabilities, abs=0.015)


def test_query_samples_round_trip_through_sentencepiece(spark, model, tiny_dir):
    texts = dict(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    samples = queries.sampled_segmentations(spark, tiny_dir).collect()
    assert (
        len({(sample.doc_id, tuple(sample.ids)) for sample in samples})
        == len(samples)
        == 2 * len(texts)
    )
    assert all(
        sample.round_trip and model.decode(sample.ids) == texts[sample.doc_id]
        for sample in samples
    )


def test_sampling_depends_on_row_key_and_not_partitioning(frame, monkeypatch):
    df = frame(
        TEXT_SCHEMA,
        [
            (doc_id, f"{make_text(doc_id % 20)} internationalization")
            for doc_id in range(40)
        ],
    )
    baseline_df = segmentation.sample_segmentations(df.coalesce(1), alpha=0.1)
    monkeypatch.setattr(segmentation, "SAMPLE_BYTES_AT_ONCE", 1500)
    assert dataframes_equal(
        baseline_df, segmentation.sample_segmentations(df.repartition(3), alpha=0.1)
    )
    assert baseline_df.select("perturbed_score").distinct().count() == 80
    assert not dataframes_equal(
        baseline_df, segmentation.sample_segmentations(df, alpha=0.1, seed=1)
    )


def test_handles_edge_case_rows(frame, model):
    edge_cases = [
        " ",
        "  a\t\r\n",
        "▁mark▁",
        "<s><0x41>",
        "\x00𓀀the\u0301中文",
        "x" * 5000,
        make_text(0, 200_000),
    ]
    df = frame(
        TEXT_SCHEMA,
        [*enumerate(edge_cases), (None, "no id"), (-1, None), (-2, ""), (-2, "")],
    )
    samples_df = segmentation.sample_segmentations(
        with_conflicting_columns(df, "seed", "ids")
    )
    decoded = segmentation.decode_segmentations(samples_df).toArrow().to_pylist()
    expected_texts = {**dict(enumerate(edge_cases)), None: "no id", -1: "", -2: ""}
    assert Counter(row["doc_id"] for row in decoded) == dict.fromkeys(
        expected_texts, 2
    ) | {-1: 1}
    for row in decoded:
        assert (
            row["round_trip"]
            and row["text"] == model.decode(row["ids"]) == expected_texts[row["doc_id"]]
        )
    assert segmentation.sample_segmentations(frame(TEXT_SCHEMA, [])).collect() == []


def test_decode_handles_edge_case_token_ids(frame, model):
    word_id = model.piece_to_id("▁word")
    partial_utf8_id = model.piece_to_id("<0xE2>")
    df = frame(
        "no int, ids array<int>",
        enumerate(
            [None, [], [1, word_id, None, -5, 10**6, word_id, 2], [partial_utf8_id]]
        ),
    )
    decoded_df = segmentation.decode_segmentations(df).drop("ids")
    assert collect_sorted(decoded_df) == [
        (0, None),
        (1, ""),
        (2, "word word"),
        (3, "\ufffd"),
    ]
