"""Views of Arrow batches for the NumPy code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items whose sizes add up to less than ``limit`` plus their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The batches, cut between rows into portions of about ``limit`` bytes of ``text``, to bound a task's memory."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``joined_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Texts cut into words, so that costly work is done once for each distinct word.

    Text ``i`` is the concatenation of ``distinct[code]`` over ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> "Words":
        """Cut the texts of ``joined_bytes`` before the positions ``cuts``."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[cuts] = is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = unpack_texts(data, starts).dictionary_encode()
        return cls(
            words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
        )


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """One row per list, filled up with zeros. A null list is all zeros, and a null element is NaN."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy(zero_copy_only=False)
    return matrix
