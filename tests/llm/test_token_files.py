import os
import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tallyhouse.llm import queries, token_files, word_encoder
from tallyhouse.llm.token_format import TokenLayout, TokenReader, TokenWriter
from tests.llm.support import TEXT_SCHEMA, make_text, with_conflicting_columns
from tests.support.frames import collect_sorted


def tokenizer_path(name=token_files.DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_rows(texts, path, end_id=0):
    tokenizer, offset = Tokenizer.from_file(path), 0
    for doc_id in sorted(texts):
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


def serialize_token_ids(token_ids, layout):
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, layout)
    for doc_id, chunk in enumerate(np.array_split(token_ids, 7)):
        writer.add(np.array([doc_id]), np.array([len(chunk)]), chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    documents_pdf = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    expected = reference_token_rows(
        dict(zip(documents_pdf.doc_id, documents_pdf.text)), tokenizer_path()
    )
    assert collect_sorted(queries.token_file_digests(spark, tiny_dir)) == [
        (*row, zlib.crc32(token_bytes)) for *row, token_bytes in expected
    ]


@pytest.mark.parametrize("id_bytes, plane_bits", [(2, 8), (2, 1), (4, 8), (4, 1)])
def test_reader_supports_arbitrary_token_ranges(id_bytes, plane_bits):
    token_ids = np.random.default_rng(0).integers(0, 256**id_bytes, 1003)
    reader = TokenReader(
        pa.BufferReader(
            serialize_token_ids(token_ids, TokenLayout(100, id_bytes, plane_bits))
        )
    )
    for start, end in [(0, 1003), (0, 1), (99, 101), (100, 200), (1002, 1003)]:
        assert reader.read(start, end).tolist() == token_ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(1000, 1004)


@pytest.mark.parametrize("plane_bits", [8, 1])
def test_byte_and_bit_planes_compress_better_than_raw_ids(plane_bits):
    token_ids = np.random.default_rng(0).geometric(0.002, 200_000).astype("<u2")
    assert len(
        serialize_token_ids(token_ids, TokenLayout(65_536, 2, plane_bits))
    ) < 0.95 * len(zstandard.compress(token_ids.tobytes()))


def test_reader_detects_truncated_and_corrupt_files():
    file_bytes = serialize_token_ids(np.arange(1000), TokenLayout(1000, 2, 8))
    # Both files are corrupted on purpose for the test.
    with pytest.raises(ValueError, match="Not a complete"):
        TokenReader(pa.BufferReader(file_bytes[:-1]))
    with pytest.raises(zstandard.ZstdError):
        TokenReader(pa.BufferReader(file_bytes[:50] + b"\xff" + file_bytes[51:])).read(
            0, 10
        )


@pytest.mark.parametrize(
    "name, end_id, plane_bits",
    [("byte_bpe_50k.json", 0, 8), ("word_bpe_49k.json", 70_000, 1)],
)
def test_edge_case_rows_round_trip_across_shards(
    spark, frame, set_conf, monkeypatch, tmp_path, name, end_id, plane_bits
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(token_files, "TEXT_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(word_encoder, "CACHED_WORDS", 50)
    rng = random.Random(0)
    fragments = [
        *"    \n\n\t\xa0\u2003\u3000\x85\x1c\x00aé中1.,_'<|>²😀",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)
    ]
    texts = dict(
        enumerate(
            [None, "", " ", make_text(0, 100_000), "x" * 50_000, *random_texts],
            start=-3,
        )
    )
    df = with_conflicting_columns(
        frame(TEXT_SCHEMA, [*texts.items(), (-1, " "), (None, "no id")]),
        "ids",
        "start",
        "shard",
    )
    output_dir = f"{tmp_path}/token files"
    manifest_df = token_files.write_token_files(
        df, output_dir, tokenizer_path(name), end_id, 1001, plane_bits
    )
    assert manifest_df.count() > 1
    assert collect_sorted(token_files.read_token_files(spark, output_dir)) == list(
        reference_token_rows(texts, tokenizer_path(name), end_id)
    )


def test_word_encoder_matches_tokenizer_for_all_unicode_letters():
    text = "".join(f" a{char}" for char in map(chr, range(0x110000)) if char.isalpha())
    token_ids, _ = word_encoder.WordEncoder(
        Path(tokenizer_path()).read_text("utf-8")
    ).encode(pa.array([text.encode()]))
    assert (
        token_ids.tolist()
        == Tokenizer.from_file(tokenizer_path())
        .encode(text, add_special_tokens=False)
        .ids
    )


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, frame, tmp_path):
    assert (
        token_files.write_token_files(frame(TEXT_SCHEMA, []), str(tmp_path)).collect()
        == []
    )
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        token_files.write_token_files(frame(TEXT_SCHEMA, []), str(tmp_path))
