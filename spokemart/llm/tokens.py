"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokemart.llm.corpus import (
    Batches,
    flatten_binary_array,
    concat_ranges,
    broadcast_with_code,
    utf8_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each Python worker caches token ids for up to this many words, at about 50 bytes per word.
_MAX_CACHED_WORDS = 1_000_000
_WORD_BATCH_SIZE = 2_000

# Words that a byte-level pre-tokenizer never splits, regardless of its Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")
_PUNCTUATION = b".,!?;:"

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids`.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than
    `capacity` tokens are split: the first piece holds the remainder, and all others are full.
    `start` is the piece's token offset in the document, and `ids` holds the piece's token ids as
    little-endian unsigned 32-bit integers.

    `tokenizer_file` is a local file in the `tokenizers` format and defaults to `byte_bpe_50k.json`
    in the TOKENIZER_DIR directory. It is broadcast to the executors.

    Null or empty text encodes to just `end_id`. Rows are processed independently, even if their id
    is null or duplicated. Other columns are ignored. Empty input produces an empty result.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    # A worker deserializes a broadcast once, so all of its tasks share the encoder's cache.
    encoder = broadcast_with_code(
        docs.sparkSession, WordEncoder(Path(path).read_text("utf-8"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(
        partial(_tokenize_batches, encoder, capacity, end_id), schema
    )


class WordEncoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    Texts are split into words only where a byte-level tokenizer is guaranteed to split them too.
    With any other tokenizer, texts are encoded whole.
    """

    def __init__(
        self, tokenizer_json: str, max_cached_words: int = _MAX_CACHED_WORDS
    ) -> None:
        self._definition = tokenizer_json
        self._tokenizer = None
        self._splits = _is_byte_level(json.loads(tokenizer_json))
        self._remembered = max_cached_words if self._splits else 0
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts into a flat array of token ids and the offsets of each text."""
        content, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._splits:
            is_boundary[1:-1] = _find_word_boundaries(content)
        is_boundary[text_offsets] = True
        word_offsets = is_boundary.nonzero()[0]
        words = _binary_array(content, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, evicting the least recently used cache entries."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[word_indices[word_indices >= 0]] = (word_indices >= 0).nonzero()[0]
        cache_misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(cache_misses))
        encoded = map(
            self._tokenize, batched(cache_misses.to_pylist(), _WORD_BATCH_SIZE)
        )
        all_ids = pa.concat_arrays([self._ids, *encoded])
        recent_slots = np.concatenate([slots, (word_indices < 0).nonzero()[0]])[
            : self._remembered
        ]
        self._words = pa.concat_arrays([self._words, cache_misses]).take(recent_slots)
        self._ids = all_ids.take(recent_slots)
        return all_ids.take(slots)

    def _tokenize(self, words: tuple[bytes, ...]) -> pa.Array:
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        model = self._tokenizer.model

        def encode_word(word: bytes) -> list[int]:
            text = word.decode(errors="replace")
            if self._splits and _PLAIN_WORD.fullmatch(text):
                # Call the model directly: preprocessing would take four times as long as the model.
                byte_level_text = word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                return [token.id for token in model.tokenize(byte_level_text)]
            return self._tokenizer.encode(text, add_special_tokens=False).ids

        return pa.array(list(map(encode_word, words)), self._ids.type)


def _is_byte_level(config: dict) -> bool:
    """Check for standard byte-level pre-tokenization with no added tokens that affect splitting."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries after each byte except the last.

    Boundaries fall between a visible character and whitespace, between a letter and punctuation,
    and between a single line feed and a letter.
    """
    is_visible = (content > 0x20) & (content < 0x7F)
    # No two-byte character at or above U+00C0 is whitespace.
    is_visible[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
    is_line_end = is_visible[:-1] & (content[1:] == ord("\n"))
    is_boundary = is_line_end | is_visible[:-1] & (content[1:] == ord(" "))
    is_boundary[1:] |= is_line_end[:-1] & is_letter[2:]
    for mark in _PUNCTUATION:
        is_boundary |= is_letter[:-1] & (content[1:] == mark)
    return is_boundary


def _binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * content.itemsize), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _tokenize_batches(
    encoder: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in batches:
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        sizes = np.diff(offsets) + 1
        piece_counts = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), piece_counts)
        piece = concat_ranges(np.zeros_like(sizes), piece_counts)
        end = sizes[row] - (piece_counts[row] - 1 - piece) * capacity
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": _binary_array(ids, np.append(0, length.cumsum())).cast(
                    pa.binary()
                ),
            }
        )
    # Workers are reused across tasks and would otherwise hold freed Arrow memory in later stages.
    pa.default_memory_pool().release_unused()
