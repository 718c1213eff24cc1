"""Corpus tokenization with word-level caching, so cost scales with the number of distinct words.

A BPE tokenizer never merges across pre-tokenizer boundaries. Text can therefore be split at those
boundaries into *chunks* of roughly one word, and each chunk's encoding can be cached and reused.
"""

import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from budgetweave.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    build_list_array,
    sizes_to_offsets,
)

PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_BYTES = 64
_BEFORE, _BETWEEN = 1, 2

# Synthetic text covering every split rule, used to check that a tokenizer is compatible with them.
_PROBE_TEXT = (
    "It's one,  two...\n\nThree: é\xa0 x#1 of the 2024 rows!\n \tEnd.Next;\nDone? "
)


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _build_split_table() -> np.ndarray:
    """Build a lookup table of whether text may be split before or within each byte pair."""
    # UTF-8 whitespace starts with one of these bytes.
    whitespace_lead_bytes = list(b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")
    non_whitespace_bytes = np.setdiff1d(np.arange(256), whitespace_lead_bytes)
    table = np.zeros((256, 256), np.uint8)
    table[ord(" "), non_whitespace_bytes] = _BEFORE
    table[ord("\n"), non_whitespace_bytes] = _BEFORE | _BETWEEN
    table[np.ix_(list(ascii_letters.encode()), list(b".,;:!?#"))] = _BETWEEN
    return table.ravel()


_SPLIT_TABLE = _build_split_table()


def chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split texts into words (with leading space), newlines and punctuation."""
    # Look up split flags for the byte pair around each offset. Text boundaries get a plain split.
    split_flags = np.zeros(len(data) + 1, np.uint8)
    split_flags[1:-1] = _SPLIT_TABLE.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    split_flags[text_offsets] = _BETWEEN
    is_boundary = split_flags >= _BETWEEN
    is_boundary[:-1] |= (split_flags[1:] & _BEFORE).view(bool)
    return np.flatnonzero(is_boundary)


class Chunks:
    """Texts split into dictionary-encoded chunks. ``distinct`` holds the unique chunks."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = get_bytes_and_offsets(texts)
        split_offsets = chunk_offsets(data, text_offsets)
        chunks = build_binary_array(data, split_offsets).dictionary_encode()
        self.distinct = chunks.dictionary
        self._in_order = chunks.indices
        self._first_of_text = np.searchsorted(split_offsets, text_offsets)

    def expand(self, chunk_values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expand one list per distinct chunk into all texts' flattened values and their offsets."""
        expanded = chunk_values.take(self._in_order)
        offsets = expanded.offsets.to_numpy()[self._first_of_text]
        return expanded.values.to_numpy(), offsets.astype(np.int64)


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[str], list[int]], cache: dict[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated encodings of all texts and each text's offset into them.

    ``encode`` maps a chunk to a list of integers. It is called only for chunks missing from
    ``cache``, which is populated up to a fixed size.
    """
    chunks = Chunks(texts)
    distinct_chunks = chunks.distinct.to_numpy(zero_copy_only=False).tolist()
    encoded = list(map(cache.get, distinct_chunks))
    for index in [index for index, cached in enumerate(encoded) if cached is None]:
        chunk = distinct_chunks[index]
        encoded[index] = array("i", encode(chunk.decode())).tobytes()
        if len(cache) < _MAX_CACHED_CHUNKS and len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            cache[chunk] = encoded[index]

    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    chunk_values = build_list_array(
        np.frombuffer(b"".join(encoded), np.int32), sizes_to_offsets(sizes)
    )
    return chunks.expand(chunk_values)


class DocumentEncoder:
    """Encodes documents with a broadcast ``tokenizers`` file, appending ``end_id`` to each.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``. The tokenizer must split
    between words and punctuation; it is rejected if it merges them in a probe text.
    """

    def __init__(self, spark: SparkSession, path: str | Path, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.id_count = max(*tokenizer.get_vocab().values(), end_id) + 1
        # Each Python worker keeps its copy of a broadcast, so the cache dict persists across tasks.
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, _build_translation_table(tokenizer), {})
        )
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        if (
            probe_ids[:-1].tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"{path} does not tokenize word by word")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        tokenizer, translation_table, cache = self._shared.value
        tokenize_word = tokenizer.model.tokenize

        def encode_chunk(chunk: str) -> list[int]:
            if translation_table and PLAIN_WORD_PATTERN.fullmatch(chunk):
                return [
                    token.id
                    for token in tokenize_word(chunk.translate(translation_table))
                ]
            return tokenizer.encode(chunk, add_special_tokens=False).ids

        token_ids, offsets = encode_by_chunks(texts, encode_chunk, cache)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain-word character to its normalized, pre-tokenized form.

    This lets plain words be passed directly to the model, which is three times as fast. Returns an
    empty table if the tokenizer does not preprocess plain words character by character.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not tokenizer.pre_tokenizer or any(
        map(PLAIN_WORD_PATTERN.fullmatch, added_tokens)
    ):
        return {}
    letters = "".join(filter(PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
    table = {
        ord(character): "".join(pre_tokenize(character)) for character in f" {letters}"
    }
    probe_words = [f" {letters}", letters[::-1]]
    return (
        table
        if all(pre_tokenize(word) == [word.translate(table)] for word in probe_words)
        else {}
    )
