"""SentencePiece encoding and decoding, with segmentation sampling for subword regularization.

Adding Gumbel noise to the log probability of every segmentation and taking the top k gives a sample without
replacement (Kool, van Hoof and Welling, 2019). A* search finds the top k without enumerating the rest (Maddison,
Tarlow and Minka, 2014): each lattice branch is ranked by its maximum perturbed score, which is itself a Gumbel
variable, located at the branch's exact total log probability and truncated at its parent's score.
"""

import heapq
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, when, xxhash64

from tallyhouse.llm.arrays import lengths_to_offsets, split_text_batches
from tallyhouse.llm.frames import utf8_text
from tallyhouse.llm.lattice import END, Lattice, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
# Batch size limit per task, measured as text bytes multiplied by samples per text.
SAMPLE_BYTES_AT_ONCE = 2**20
SAMPLE_SCHEMA = """
    doc_id bigint, sample_no int, ids array<int>, n_tokens bigint, log_prob double, perturbed_score double,
    log_inclusion double, round_trip boolean"""


class Sample(NamedTuple):
    path: np.ndarray
    log_prob: float
    perturbed_score: float
    log_inclusion: float


def _log_inclusion_probability(log_prob: float, threshold: float) -> float:
    """Return the log probability that a Gumbel variable with location ``log_prob`` exceeds ``threshold``."""
    margin = log_prob - threshold
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))


def _sample_word_suffix(
    lattice: Lattice, candidates: list[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample a path that starts with one of the candidate edges and runs to the end of the word."""
    path = []
    while candidates:
        path.append(
            candidates[
                (
                    lattice.log_chance[candidates] + rng.gumbel(size=len(candidates))
                ).argmax()
            ]
        )
        candidates = lattice.leaving(lattice.targets[path[-1]])
    return np.array(path, np.int64)


def _search_top_paths(
    lattice: Lattice,
    walks: Sequence[tuple[np.ndarray, np.ndarray]],
    rng: np.random.Generator,
) -> list[Sample]:
    """Return a text's top paths by perturbed score, one for each of the random ``walks`` over its words.

    A branch is a prefix plus the edges excluded from following it. Its best child inherits its score and is drawn in
    proportion to probability, so the best branch is expanded in a single pass along a random walk. Sibling branches
    along that path are then scored, and those that could still be selected are pushed onto the search frontier.
    """
    tiebreaker, results = count(), []
    frontier = [(-rng.gumbel(), next(tiebreaker), np.zeros(0, np.int64), ())]
    for edges, word_offsets in walks:
        if not frontier:
            break
        cost, _, prefix, excluded = heapq.heappop(frontier)
        head = np.concatenate(
            [
                prefix,
                _sample_word_suffix(
                    lattice, lattice.siblings(excluded) if excluded else [], rng
                ),
            ]
        )
        completed_words = np.count_nonzero(lattice.targets[head] == END)
        path = np.concatenate(
            [head, edges[word_offsets[completed_words] : word_offsets[-1]]]
        )
        log_probs = np.cumulative_sum(lattice.log_chance[path], include_initial=True)
        depth = len(prefix)
        results.append((path, log_probs[-1], -cost))

        sibling_log_probs = lattice.log_rest[path[depth:]]
        if excluded:
            sibling_log_probs[0] = np.logaddexp.reduce(
                lattice.log_chance[lattice.siblings((*excluded, path[depth]))]
            )
        scores = (
            log_probs[depth:-1]
            + sibling_log_probs
            - np.log(rng.standard_exponential(len(sibling_log_probs)))
        )
        top_steps = (
            scores.argpartition(-len(walks))[-len(walks) :]
            if len(scores) > len(walks)
            else range(len(scores))
        )
        for step in (step for step in top_steps if scores[step] > -math.inf):
            next_excluded = (*(() if step else excluded), path[depth + step])
            heapq.heappush(
                frontier,
                (
                    np.logaddexp(cost, -scores[step]),
                    next(tiebreaker),
                    path[: depth + step],
                    next_excluded,
                ),
            )
    threshold = -frontier[0][0] if frontier else -math.inf
    return [
        Sample(path, log_prob, score, _log_inclusion_probability(log_prob, threshold))
        for path, log_prob, score in results
    ]


def sample_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch, samples: int
) -> pa.RecordBatch:
    """Sample segmentations for a batch with ``doc_id``, binary ``text`` and ``seed`` columns."""
    words = vocabulary.words(batch["text"])
    lattice = Lattice(vocabulary, words.distinct)
    rngs = [
        np.random.default_rng(seed) for seed in batch["seed"].to_numpy().view(np.uint64)
    ]
    states = [
        rng.bit_generator.random_raw((samples, n))
        for rng, n in zip(rngs, np.diff(words.offsets))
    ]
    walks = [lattice.walk(words.codes, state) for state in np.hstack(states)]

    row_indices, sample_numbers, results = [], [], []
    for row_index, rng in enumerate(rngs):
        doc_slice = slice(words.offsets[row_index], words.offsets[row_index + 1] + 1)
        for i, sample in enumerate(
            _search_top_paths(
                lattice, [(edges, offsets[doc_slice]) for edges, offsets in walks], rng
            )
        ):
            row_indices.append(row_index)
            sample_numbers.append(i + 1)
            results.append(sample._replace(path=lattice.pieces[sample.path]))
    paths, *scores = zip(*results)
    lengths = np.array([len(path) for path in paths])
    ids = pa.ListArray.from_arrays(lengths_to_offsets(lengths), np.concatenate(paths))
    columns = {
        "doc_id": batch["doc_id"].take(row_indices),
        "sample_no": pa.array(sample_numbers, pa.int32()),
        "ids": ids,
        "n_tokens": lengths,
        **dict(zip(Sample._fields[1:], np.array(scores))),
        "round_trip": pc.equal(vocabulary.decode(ids), batch["text"].take(row_indices)),
    }
    return pa.record_batch(columns)


def _load_vocabulary(model_path: str | None, alpha: float = 1.0) -> Vocabulary:
    return Vocabulary(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), alpha
    )


def sample_segmentations(
    documents: DataFrame,
    model_path: str | None = None,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each full ``text``, or all of them if fewer exist.

    The model must support byte fallback and defaults to the one in ``$TOKENIZER_DIR``. Text is not normalized. A lower
    ``alpha`` flattens the distribution. Sampling depends only on ``seed``, ``doc_id`` and the text, so results are
    deterministic across partitionings and task retries.

    Returns one row per sample: ``doc_id``, one-based ``sample_no``, ``ids``, ``n_tokens``, ``log_prob`` (normalized
    over all the text's segmentations), descending ``perturbed_score``, ``log_inclusion`` (the log inclusion probability
    given the next best score; weighting by ``exp(log_prob - log_inclusion)`` gives unbiased means), and ``round_trip``
    (whether the ids decode to the original text).

    Null or empty text yields one sample with no ids. Rows are encoded independently: duplicate rows produce duplicate
    results, and a null id seeds the sampler like any other id.
    """
    if samples < 1:
        raise ValueError("samples must be positive")
    vocabulary = _load_vocabulary(model_path, alpha)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(
            batches, SAMPLE_BYTES_AT_ONCE // max(2, samples)
        ):
            yield sample_batch(vocabulary, batch, samples)

    doc_id = col("doc_id").cast("bigint")
    seeded_docs = documents.select(
        doc_id.alias("doc_id"), utf8_text(), xxhash64(lit(seed), doc_id).alias("seed")
    )
    return seeded_docs.mapInArrow(encode_partition, SAMPLE_SCHEMA)


def decode_segmentations(
    encoded: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``ids``.

    A null array decodes to null. Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = _load_vocabulary(model_path)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded.withColumn(
        "text",
        when(col("ids").isNotNull(), make_valid_utf8(decode_ids("ids").cast("string"))),
    )
