"""Cached tokenization that encodes each distinct word once and produces the same ids as encoding whole texts.

A byte-level tokenizer pre-tokenizes text into runs of letters, digits, other symbols and whitespace, each with an
optional leading space. This module splits text only where that pre-tokenizer is guaranteed to split. With any other
kind of tokenizer, texts are encoded without splitting.
"""

import json
import string
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import Words, pack_texts

CACHED_WORDS = 600_000
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _can_split_into_runs(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
    )
    added_tokens = config["added_tokens"]
    has_contextual_tokens = any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    )
    has_space_or_alpha_tokens = any(
        " " in token["content"] or token["content"].isalpha() for token in added_tokens
    )
    return is_plain_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or has_contextual_tokens
        or has_space_or_alpha_tokens
    )


def _build_run_boundary_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of byte pairs that always span a run boundary. Apostrophes may join following letters."""
    is_boundary = np.zeros((256, 256), bool)
    char_classes = (string.ascii_letters, string.digits, string.punctuation)
    for char_class in char_classes:
        other_chars = "".join(
            other for other in (*char_classes, " \n") if other != char_class
        )
        is_boundary[
            np.ix_(
                list(char_class.replace("'", "").encode()), list(other_chars.encode())
            )
        ] = True
    for pair in (pair for token in added_tokens for pair in pairwise(token)):
        is_boundary[pair] = False
    return is_boundary.ravel()


class WordEncoder:
    """Wraps a tokenizer loaded from a JSON string and caches the token ids of recently seen words."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.may_cut = _can_split_into_runs(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self.run_ends = _build_run_boundary_table(added_tokens)
        self.takes_space = np.arange(256) > ord(" ")
        self.takes_space[
            [*UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        # In the model's alphabet, printable bytes map to themselves and the rest, in order, to code points from U+0100.
        unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
        self.byte_signs = [
            256 + unprintable.index(byte) if byte in unprintable else byte
            for byte in range(256)
        ]
        self.known: dict[bytes, bytes] = {}

    def _words(self, texts: pa.Array) -> Words:
        data, offsets = pack_texts(texts)
        if not self.may_cut:
            return Words.cut(data, offsets, offsets)
        run_ends = 1 + np.flatnonzero(
            self.run_ends[data[:-1] * np.uint16(256) + data[1:]]
        )
        spaces = np.flatnonzero(data == ord(" "))
        spaces = spaces[~np.isin(spaces + 1, offsets, kind="table")]
        return Words.cut(
            data,
            offsets,
            np.concatenate([run_ends, spaces[self.takes_space[data[spaces + 1]]]]),
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self.may_cut and text.removeprefix(" ").isalpha():
            # The word is already a single run, so skip the expensive pre-tokenization step.
            token_ids = [
                token.id
                for token in self.model.tokenize(
                    word.decode("latin-1").translate(self.byte_signs)
                )
            ]
        else:
            token_ids = self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        self.known[word] = packed = array("I", token_ids).tobytes()
        return packed

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts and return their concatenated token ids and per-text offsets."""
        if len(self.known) > CACHED_WORDS or not self.may_cut:
            self.known.clear()
        words = self._words(texts)
        get_cached = self.known.get
        packed = [
            get_cached(word) or self._learn(word)
            for word in words.distinct.to_numpy(zero_copy_only=False)
        ]
        data, offsets = pack_texts(
            pa.array(packed, pa.large_binary()).take(words.codes)
        )
        return data.view(np.uint32), offsets[words.offsets] // 4
