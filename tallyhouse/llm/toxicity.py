"""k-nearest-neighbour toxicity scoring by TF-IDF cosine similarity, with the nearest labelled examples as evidence.

With the full vocabulary, a text's nearest neighbours are those on the same topic, and a few insults barely affect the
similarity. The vocabulary is therefore limited to words that are significantly more frequent in toxic examples, plus
the most common words, which represent a text's non-toxic content. Votes are weighted by similarity and calibrated to
probabilities by a logistic regression fitted on the examples' leave-one-out votes.

Fitting scans the corpus to compute document frequencies. Inference is map-only, so scoring or filtering a table of
any size requires no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
    xxhash64,
)

from tallyhouse.execution import create_small_dataframe
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.block_max import MAX_EXAMPLES, BlockMaxIndex, TermVectors
from tallyhouse.llm.frames import deduplicate_by_key, materialize

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
QUERIES_PER_BATCH = 1024
# A neighbour with cosine similarity c has weight c / (1 - c + DISTANCE_FLOOR). A small non-toxic prior is added, so
# that a text scores high only if it has close toxic neighbours.
DISTANCE_FLOOR = 0.05
NON_TOXIC_PRIOR_WEIGHT = 0.5
# Prior intercept and slope, which map a vote of 0.5 to a probability of 0.5, and the L2 penalty for deviating from them.
DEFAULT_CALIBRATION = (-4.0, 8.0)
CALIBRATION_REGULARIZATION = 0.05
COUNTS_TYPE = "array<struct<term: bigint, count: bigint>>"
PREDICTION_TYPE = """
    score double, predicted int, vote double, evidence array<struct<doc_id: bigint, cosine: double, toxic: double>>"""


@dataclass(frozen=True)
class ToxicitySettings:
    """Classifier size limits, which bound all data collected to the driver and sent to tasks.

    Training uses at most ``max_examples`` labelled documents, sampled by hash. The vocabulary consists of their
    ``common_terms`` most common words and up to ``marker_terms`` words whose likelihood-ratio statistic for toxicity
    exceeds ``significance`` times the logarithm of the number of examples.
    """

    neighbours: int = 15
    evidence: int = 3
    max_examples: int = 30_000
    marker_terms: int = 2048
    common_terms: int = 24
    significance: float = 3.0


def _words(text: Column | str = "text") -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled documents and return each distinct text with its ``digest``, a ``doc_id`` and its mean label."""
    labels = deduplicate_by_key(labels, "doc_id", "toxic").withColumn(
        "toxic", col("toxic").cast("double")
    )
    labels = labels.filter(col("toxic").between(0, 1)).join(
        documents.select("doc_id"), "doc_id"
    )
    sample = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = documents.join(broadcast(sample), "doc_id").withColumn(
        "digest", xxhash64("text")
    )
    labelled = materialize(labelled, "toxicity-examples")
    deduplicated = labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), avg("toxic").alias("toxic")
    )
    return labelled.select("doc_id", "text").join(broadcast(deduplicated), "doc_id")


def _log_likelihood_ratio(
    toxic_count: Column, doc_count: Column, total_toxic: float, total_docs: int
) -> Column:
    """Compute Dunning's G statistic for a word found in ``doc_count`` examples, ``toxic_count`` of them toxic."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    ll_without_word = when(
        doc_count < total_docs,
        log_likelihood(total_toxic - toxic_count, total_docs - doc_count),
    ).otherwise(0)
    return 2 * (
        log_likelihood(toxic_count, doc_count)
        + ll_without_word
        - log_likelihood(lit(total_toxic), lit(total_docs))
    )


def _select_terms(examples: DataFrame, settings: ToxicitySettings) -> list[str]:
    total_toxic, total_docs = examples.agg(F.sum("toxic"), count("*")).first()
    if not total_docs:
        return []
    occurrences = examples.select(
        "toxic", explode(array_distinct(_words())).alias("word")
    )
    word_stats = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("texts")
    )
    toxic_count = col("toxic")
    doc_count = col("texts")
    word_stats = materialize(
        word_stats.withColumn(
            "g", _log_likelihood_ratio(toxic_count, doc_count, total_toxic, total_docs)
        ),
        "toxicity-words",
    )

    is_marker = (toxic_count > doc_count * total_toxic / total_docs) & (
        col("g") > settings.significance * math.log(total_docs)
    )
    marker_words = (
        word_stats.filter(is_marker)
        .orderBy(desc("g"), "word")
        .limit(settings.marker_terms)
    )
    common_words = word_stats.orderBy(desc("texts"), "word").limit(
        settings.common_terms
    )
    return sorted({row.word for row in marker_words.union(common_words).collect()})


def _inverse_document_frequencies(documents: DataFrame, terms: list[str]) -> np.ndarray:
    vocabulary = create_small_dataframe(
        documents.sparkSession, zip(terms), "word string"
    )
    words = documents.select(explode(array_distinct(_words())).alias("word"))
    frequencies = dict(
        words.join(broadcast(vocabulary), "word").groupBy("word").count().collect()
    )
    return np.log(
        (1 + documents.count())
        / np.array([frequencies[term] for term in terms], np.float64)
    )


def _count_terms(words: pa.ListArray, terms: list[str]) -> pa.ListArray:
    """Count term frequencies in each list of words, identifying each term by its index in ``terms``."""
    term_ids = (
        pc.index_in(words.flatten(), pa.array(terms, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    row_ids = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())
    flat_indices, counts = np.unique(
        (row_ids * len(terms) + term_ids)[term_ids >= 0], return_counts=True
    )
    row_ids, term_ids = np.divmod(flat_indices, len(terms))
    entries = pa.record_batch({"term": term_ids, "count": counts}).to_struct_array()
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_ids, minlength=len(words))), entries
    )


def _iter_query_batches(
    rows: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    return (
        rows.slice(start, QUERIES_PER_BATCH)
        for start in range(0, len(rows), QUERIES_PER_BATCH)
    )


class _ExampleIndex:
    """Nearest-neighbour index over the training examples."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, settings: ToxicitySettings):
        self.idf, self.settings = idf, settings
        # Append a sentinel entry for unfilled slots in a neighbour list.
        self.ids = np.append(examples["doc_id"].to_numpy(), 0)
        self.toxic = np.append(examples["toxic"].to_numpy(), 0)
        self.index = BlockMaxIndex(
            self._vectors(examples["counts"].combine_chunks()), len(idf)
        )

    def _vectors(self, counts: pa.ListArray) -> TermVectors:
        terms, frequencies = (field.to_numpy() for field in counts.flatten().flatten())
        offsets = lengths_to_offsets(pc.list_value_length(counts).to_numpy())
        return TermVectors(
            offsets, terms, (1 + np.log(frequencies)) * self.idf[terms]
        ).normalized()

    def vote(
        self, counts: pa.ListArray, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's vote and evidence. Pass the texts' own ids as ``exclude_ids`` for leave-one-out voting."""
        k = self.settings.neighbours
        neighbours, cosines, _ = self.index.search(
            self._vectors(counts), k + (exclude_ids is not None)
        )
        is_valid = cosines > 0
        if exclude_ids is not None:
            is_valid &= self.ids[neighbours] != exclude_ids[:, None]
        ranks = is_valid.cumsum(axis=1)
        weights = np.where(
            is_valid & (ranks <= k), cosines / (1 - cosines + DISTANCE_FLOOR), 0
        )
        votes = (weights * self.toxic[neighbours]).sum(axis=1) / (
            weights.sum(axis=1) + NON_TOXIC_PRIOR_WEIGHT
        )

        is_evidence = is_valid & (ranks <= self.settings.evidence)
        fields = {
            "doc_id": self.ids[neighbours[is_evidence]],
            "cosine": cosines[is_evidence],
            "toxic": self.toxic[neighbours[is_evidence]],
        }
        return votes, pa.ListArray.from_arrays(
            lengths_to_offsets(is_evidence.sum(axis=1)),
            pa.record_batch(fields).to_struct_array(),
        )

    def vote_on_examples(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for examples in chain.from_iterable(map(_iter_query_batches, batches)):
            votes, _ = self.vote(examples["counts"], examples["doc_id"].to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": examples["doc_id"],
                    "toxic": examples["toxic"],
                    "vote": votes,
                }
            )


def _fit_calibration(votes: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression of labels on votes using damped Newton steps, and return its intercept and slope."""
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.array(DEFAULT_CALIBRATION)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (labels - probs) - CALIBRATION_REGULARIZATION * (
            coefficients - DEFAULT_CALIBRATION
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + CALIBRATION_REGULARIZATION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, np.abs(step).max())
    return coefficients.round(6).tolist()


class ToxicityModel:
    """Classifier fitted on ``documents``, which must be unique by ``doc_id``, and ``labels`` (see ``score_toxicity``)."""

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ):
        if not 0 < settings.max_examples <= MAX_EXAMPLES:
            raise ValueError(f"max_examples must be from 1 to {MAX_EXAMPLES}")
        examples = _sample_training_examples(documents, labels, settings.max_examples)
        self.terms = terms = _select_terms(examples, settings)

        @arrow_udf(COUNTS_TYPE)
        def count_terms(words: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [_count_terms(batch, terms) for batch in _iter_query_batches(words)]
            )

        examples = materialize(
            examples.withColumn("counts", count_terms(_words())).drop("text"),
            "term-counts",
        )
        idf = _inverse_document_frequencies(documents, terms)
        self._voters = _ExampleIndex(
            examples.toArrow().sort_by("digest"), idf, settings
        )
        loo_votes = examples.mapInArrow(
            self._voters.vote_on_examples, "doc_id bigint, toxic double, vote double"
        )
        loo_votes = loo_votes.toArrow().sort_by("doc_id")
        self.intercept, self.slope = _fit_calibration(
            loo_votes["vote"].to_numpy(), loo_votes["toxic"].to_numpy()
        )

    def _judgements(self, words: pa.ListArray) -> pa.StructArray:
        votes, evidence = self._voters.vote(_count_terms(words, self.terms))
        scores = 1 / (1 + np.exp(-self.intercept - self.slope * votes))
        fields = {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "vote": votes,
            "evidence": evidence,
        }
        return pa.record_batch(fields).to_struct_array()

    def judge(self, text: Column | str) -> Column:
        """Score a batch or streaming text column as a struct of ``score``, ``predicted``, ``vote`` and ``evidence``."""

        @arrow_udf(PREDICTION_TYPE)
        def predict_toxicity(words: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judgements(batch) for batch in _iter_query_batches(words)]
            )

        return predict_toxicity(_words(text))


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Train on the documents that have a ``toxic`` label (0 or 1) in ``labels``, then score every ``text``.

    Returns one row per document: ``doc_id``, ``score`` (the probability that it is toxic), ``predicted`` (1 if the
    score is at least 0.5), the raw neighbour ``vote``, and ``evidence`` (the nearest examples with their cosine
    similarity and label). A score depends only on the text. Document frequencies are computed over all documents, and
    long texts are not truncated.

    A text with no vocabulary terms, such as a null or empty one, has no neighbours and is scored with a vote of 0, as
    is every text if there are no labels. Null labels are ignored. Duplicate examples are merged using their mean
    label, and similarity ties are broken by text hash. Rows with a null id are dropped, and the rest are deduplicated
    by id, keeping the greatest text or label.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    prediction = ToxicityModel(documents, labels, settings).judge("text")
    return documents.select("doc_id", prediction.alias("judgement")).select(
        "doc_id", "judgement.*"
    )
