"""Byte-level BPE encoding and decoding, with merges applied by Spark's higher-order functions.

Each task splits its texts into words and dictionary-encodes them. It streams two row types through
the JVM: word rows, emitted on a word's first occurrence in the task, and document rows, which hold
lists of word indices. ``aggregate`` applies the ranked merges to each word's bytes, and the same
task then reassembles the documents from the results. There is no shuffle, so frequent words cause
no skew and a failed task can simply be retried.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    coalesce,
    col,
    get,
    lit,
    raise_error,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    split,
    transform,
    when,
    zip_with,
)

from budgetweave.llm import corpus
from budgetweave.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    build_list_array,
    iter_batch_ranges,
    split_batches,
)
from budgetweave.llm.expressions import bind, concat_bytes, nested_literal
from budgetweave.llm.tokenizing import PLAIN_WORD_PATTERN, Chunks

# The pre-tokenization pattern that the rank files were trained with.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PLACE_SHIFT, _RANK_SHIFT = 32, 40
_NO_MERGE = 1 << 62
_SPREAD = 509
_LONG_WORD = 64
_STEPS_PER_ROUND = 1024
_BLOCK_BYTES, _BLOCK_ROWS = 8 << 20, 10_000
# Word rows populate the first two columns; document rows populate the last two.
_STREAM_SCHEMA = "number int, word array<smallint>, doc_id long, numbers binary"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks also serve as token IDs."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], remembered_bytes: int = 32 << 20
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching tiktoken's ``encode_ordinary``.

    ``ranks`` must come from BPE training and include a token for every byte. Null or empty text
    produces no tokens. Rows are encoded independently, so duplicate rows and null document IDs are
    preserved.

    Each distinct word is encoded once per partition, so larger partitions are more efficient. To
    bound memory usage, a task resets its word cache when the cache reaches ``remembered_bytes``.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a piece for each of the 256 bytes"
        )
    return (
        corpus.select_texts(docs)
        .mapInArrow(partial(_index_words, remembered_bytes), _STREAM_SCHEMA)
        .withColumn("word", _encode_word(col("word"), ranks))
        .mapInArrow(_assemble_documents, "doc_id long, ids array<int>")
    )


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token IDs to bytes. Null returns null; an unknown ID raises an error."""
    by_id = {rank: b64encode(token).decode() for token, rank in ranks.items()}
    tokens = nested_literal(
        [by_id.get(rank) for rank in range(max(by_id) + 1)], "array<binary>"
    )
    tokens, error = tokens.cast("array<string>"), raise_error(
        "an id is not in the vocabulary"
    )
    return concat_bytes(transform(ids, lambda id_: coalesce(get(tokens, id_), error)))


def _encode_word(word: Column, ranks: Mapping[bytes, int]) -> Column:
    """Encode an array of bytes as token IDs. Return null for null input."""
    num_buckets = 1 << max(ranks.values()).bit_length()
    # Spark map lookups are linear scans, so hash the rank map literal into an array of small maps.
    buckets: dict[int, dict[int, int]] = {}
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                left = ranks[token[:split_at]]
                right = ranks[token[split_at:]]
                bucket = buckets.setdefault((left * _SPREAD + right) % num_buckets, {})
                bucket[right] = rank << _RANK_SHIFT
    rank_map = nested_literal(
        [buckets.get(bucket) for bucket in range(num_buckets)],
        "array<map<string, long>>",
    )
    byte_ids = nested_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<long>"
    )

    def apply_merges(bound_map: Column) -> Column:
        initial_ids = transform(word, lambda byte: byte_ids[byte])
        return bind(initial_ids, _BpeMerger(bound_map, num_buckets).merged)

    return bind(rank_map.cast("array<map<long, long>>"), apply_merges)


def _unpack_token_id(entry: Column) -> Column:
    return entry.bitwiseAND((1 << _PLACE_SHIFT) - 1)


def _unpack_position(entry: Column) -> Column:
    return shiftright(entry, _PLACE_SHIFT).bitwiseAND(0xFF).cast("int")


def _unpack_rank(entry: Column) -> Column:
    return shiftright(entry, _RANK_SHIFT)


def _drop_first(items: Column) -> Column:
    return F.slice(items, 2, 1 << 30)


class _BpeMerger(NamedTuple):
    """A fold that repeatedly merges a word's lowest-ranked token pair, taking the leftmost on ties.

    The state is an array with one bit-packed entry per token. From high to low bits, an entry holds
    the rank of merging the token with the next one, the token's position and its ID, so the array's
    minimum identifies the next merge. Each merge only needs to look up the two adjacent pairs.
    """

    rank_map: Column
    size: int

    def merged(self, ids: Column) -> Column:
        """Apply merges until no mergeable pair remains and return the resulting token IDs."""
        short_result = aggregate(_drop_first(ids), self._chain(ids), self._step)
        rounds = sequence(lit(0), F.size(ids), lit(_STEPS_PER_ROUND))
        long_result = aggregate(rounds, self._chain(ids), self._lap)
        state = when(F.size(ids) <= _LONG_WORD, short_result).otherwise(long_result)
        return transform(state, lambda entry: _unpack_token_id(entry).cast("int"))

    def _link(self, pos: Column, left: Column, right: Column) -> Column:
        bucket = self.rank_map[(left * _SPREAD + right).bitwiseAND(self.size - 1)]
        pos_and_id = shiftleft(pos.cast("long"), _PLACE_SHIFT).bitwiseOR(left)
        return coalesce(bucket[right], lit(_NO_MERGE)).bitwiseOR(pos_and_id)

    def _chain(self, ids: Column) -> Column:
        """Build the packed state. Positions wrap around in long words, whose merges ignore them."""
        return transform(
            ids,
            lambda id_, pos: self._link(pos.bitwiseAND(0xFF), id_, get(ids, pos + 1)),
        )

    def _step(self, state: Column, _: Column) -> Column:
        def merge_at(merge_pos: Column) -> Column:
            new_id = _unpack_rank(state[merge_pos])

            def update_entry(next_entry: Column, pos: Column) -> Column:
                return (
                    when(pos > merge_pos, next_entry - (1 << _PLACE_SHIFT))
                    .when(pos < merge_pos - 1, state[pos])
                    .when(
                        pos < merge_pos,
                        self._link(pos, _unpack_token_id(state[pos]), new_id),
                    )
                    .otherwise(
                        self._link(
                            pos, new_id, _unpack_token_id(get(state, merge_pos + 2))
                        )
                    )
                )

            next_state = transform(_drop_first(state), update_entry)
            return when(state[merge_pos] >= _NO_MERGE, state).otherwise(next_state)

        return bind(_unpack_position(array_min(state)), merge_at)

    def _lap(self, state: Column, _: Column) -> Column:
        """Run one round of merge steps on a long word, or skip it if the word is fully merged.

        Steps are grouped into rounds because a fold cannot exit early and copies its state even on
        a no-op step.
        """
        next_state = aggregate(
            F.slice(state, 2, _STEPS_PER_ROUND), state, self._merge_everywhere
        )
        return when(array_min(state) >= _NO_MERGE, state).otherwise(next_state)

    def _merge_everywhere(self, state: Column, _: Column) -> Column:
        """Merge all lowest-ranked pairs at once, so a long word does not need one step per pair.

        In a trained vocabulary, a merge never creates a lower-ranked pair, so these pairs would be
        merged next anyway. When two pairs overlap, the left one takes precedence.
        """

        def merge_pairs(min_rank: Column) -> Column:
            def replace_token(entry: Column, role: Column) -> Column:
                return when(role == "L", min_rank).when(
                    role == ".", _unpack_token_id(entry)
                )

            matches = transform(
                state, lambda entry: when(_unpack_rank(entry) == min_rank, "x")
            )
            roles = split(regexp_replace(array_join(matches, "", "."), "x.", "LR"), "")
            ids = F.filter(
                zip_with(state, roles, replace_token), lambda id_: id_.isNotNull()
            )
            return bind(ids, self._chain)

        min_entry = array_min(state)
        return when(min_entry >= _NO_MERGE, state).otherwise(
            bind(_unpack_rank(min_entry), merge_pairs)
        )


def _split_chunks_into_words(chunks: pa.Array) -> pa.Array:
    """Split each chunk into a list of words. Most are a single plain word and skip the split."""
    chunks = chunks.cast(pa.string())
    is_plain_word = pc.match_substring_regex(chunks, f"^{PLAIN_WORD_PATTERN.pattern}$")
    split_indices = np.flatnonzero(~is_plain_word.to_numpy(zero_copy_only=False))
    word_lists = map(
        regex.compile(WORD_PATTERN).findall, chunks.take(split_indices).to_pylist()
    )
    unsplit = build_list_array(chunks, np.arange(len(chunks) + 1))
    take_indices = np.arange(len(chunks))
    take_indices[split_indices] = len(chunks) + np.arange(len(split_indices))
    return pa.concat_arrays([unsplit, pa.array(list(word_lists), unsplit.type)]).take(
        take_indices
    )


def _index_words(
    remembered_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each batch of texts, yielding new word rows followed by document rows."""
    cache = empty_cache = pa.array([], pa.string())
    for batch in split_batches(
        batches, min(remembered_bytes, _BLOCK_BYTES), _BLOCK_ROWS
    ):
        chunks = Chunks(batch["text"])
        words = _split_chunks_into_words(chunks.distinct)
        # Indices are assigned in order of first occurrence, so cached words keep their indices.
        encoded = pa.concat_arrays([cache, words.values]).dictionary_encode()
        indices = build_list_array(
            encoded.indices[len(cache) :], words.offsets.to_numpy()
        )
        data, offsets = get_bytes_and_offsets(encoded.dictionary[len(cache) :])
        new_words = {
            "number": np.arange(len(cache), len(encoded.dictionary), dtype=np.int32),
            "word": build_list_array(data.astype(np.int16), offsets),
        }
        docs = {
            "doc_id": batch["doc_id"],
            "numbers": build_binary_array(*chunks.expand(indices)),
        }
        rows = pa.concat_tables(
            [pa.table(new_words), pa.table(docs)], promote_options="default"
        )
        yield from rows.to_batches(_BLOCK_ROWS)
        cache = (
            encoded.dictionary
            if encoded.dictionary.nbytes < remembered_bytes
            else empty_cache
        )


def _assemble_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each document's token IDs from preceding word rows. Word index 0 resets the cache."""
    token_cache = empty_cache = [pa.array([], pa.list_(pa.int32()))]
    for batch in batches:
        reset_positions = np.flatnonzero(
            batch["number"].fill_null(-1).to_numpy() == 0
        ).tolist()
        for start, end in pairwise(sorted({0, *reset_positions, len(batch)})):
            rows = batch.slice(start, end - start)
            new_tokens = (
                rows["word"]
                .filter(rows["number"].is_valid())
                .cast(pa.list_(pa.int32()))
            )
            token_cache = [
                *(empty_cache if start in reset_positions else token_cache),
                new_tokens,
            ]
            docs = rows.select(["doc_id", "numbers"]).filter(rows["number"].is_null())
            if len(docs):
                token_cache = [pa.concat_arrays(token_cache)]
                yield from _expand_word_tokens(docs, token_cache[0])


def _expand_word_tokens(
    docs: pa.RecordBatch, word_tokens: pa.Array
) -> Iterator[pa.RecordBatch]:
    for start, end in iter_batch_ranges(
        get_bytes_and_offsets(docs["numbers"])[1], 2 << 20, len(docs)
    ):
        batch = docs.slice(start, end - start)
        index_bytes, offsets = get_bytes_and_offsets(batch["numbers"])
        token_lists = word_tokens.take(index_bytes.view(np.int32))
        ids = build_list_array(
            token_lists.values, token_lists.offsets.to_numpy()[offsets // 4]
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
