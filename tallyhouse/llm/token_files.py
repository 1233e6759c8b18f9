"""Tokenize a corpus into binary files in document order, and read them back.

Documents are range-partitioned by id, and each task streams its partition into one file (see ``token_format``). Files
are written to a temporary path and renamed when complete, and Spark commits the manifest that lists them, so failed
or retried tasks never expose partial output to readers.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import chunk_by_size, unpack_texts, split_text_batches
from tallyhouse.llm.frames import deduplicate_by_key, utf8_text
from tallyhouse.llm.token_format import TokenLayout, TokenReader, TokenWriter
from tallyhouse.llm.word_encoder import WordEncoder
from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.sources.storage import qualify_path, list_names

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MANIFEST_FILE = "manifest.parquet"
MANIFEST_SCHEMA = (
    "shard bigint, file string, n_docs bigint, n_tokens bigint, n_bytes bigint"
)
TEXT_BYTES_AT_ONCE = 4 * 2**20
IDS_PER_BATCH = 2**20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop ``uri``."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    tokens_per_block: int = 65_536,
    plane_bits: int = 8,
) -> DataFrame:
    """Write the token ids of each full ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` must be empty and accessible to both Spark and Arrow on the executors. The tokenizer is a ``tokenizers``
    JSON file and defaults to the byte-level BPE in ``$TOKENIZER_DIR``; it adds no special tokens.
    ``plane_bits`` is 8 for byte planes and 1 for bit planes. Returns the manifest, one row per file.

    Null or empty text yields only ``end_id``, and invalid UTF-8 becomes U+FFFD. Rows with a null id are dropped, and
    the rest are deduplicated by id, keeping the maximum text. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = TokenLayout(tokens_per_block, 2 if max_id < 2**16 else 4, plane_bits)
    uri = qualify_path(spark, folder)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_text_batches(batches, TEXT_BYTES_AT_ONCE)
        if (first_chunk := next(chunks, None)) is None:
            return
        # Disable tokenizer threading because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shard, (fs, path), encoder = (
            TaskContext.get().partitionId(),
            _resolve_filesystem(uri),
            WordEncoder(tokenizer_json),
        )
        filename = f"shard-{shard:07d}.tok"
        temp_path = f"{path}/.unfinished-{uuid.uuid4().hex}"
        fs.create_dir(path)
        with fs.open_output_stream(temp_path) as stream:
            writer = TokenWriter(stream, layout)
            for chunk in chain([first_chunk], chunks):
                ids, offsets = encoder.encode(chunk["text"])
                writer.add(
                    chunk["doc_id"].to_numpy(),
                    np.diff(offsets) + 1,
                    np.insert(ids, offsets[1:], end_id),
                )
            writer.finish()
            lengths = np.concatenate(writer.lengths)
            size = stream.tell()
        fs.move(temp_path, f"{path}/{filename}")
        entry = {
            "shard": shard,
            "file": filename,
            "n_docs": len(lengths),
            "n_tokens": lengths.sum(),
            "n_bytes": size,
        }
        yield pa.RecordBatch.from_pylist([entry])

    texts = deduplicate_by_key(documents, "doc_id", "text").select(
        "doc_id", utf8_text()
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    sorted_texts.mapInArrow(write_shard, MANIFEST_SCHEMA).write.parquet(
        f"{uri}/{MANIFEST_FILE}"
    )
    return read_manifest(spark, uri)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add ``start``, each file's global token offset in ``shard`` order."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST_FILE}")
    manifest = with_running_totals(manifest, {"start": col("n_tokens")}, [], ["shard"])
    return manifest.withColumn("start", col("start") - col("n_tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary and includes the end id; decode it with ``numpy.frombuffer(ids, "<u4")``.
    """
    uri = qualify_path(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                reader = TokenReader(file)
                for doc_start, doc_end in chunk_by_size(
                    np.diff(reader.offsets), IDS_PER_BATCH
                ):
                    offsets = reader.offsets[doc_start : doc_end + 1]
                    ids = reader.read(offsets[0], offsets[-1]).astype("<u4")
                    columns = {
                        "doc_id": reader.doc_ids[doc_start:doc_end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": unpack_texts(ids, 4 * (offsets - offsets[0])).cast(
                            pa.binary()
                        ),
                    }
                    yield pa.record_batch(columns)

    # Repartition explicitly: the manifest is tiny, but each row represents a large file.
    manifest = read_manifest(spark, uri).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return manifest.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
