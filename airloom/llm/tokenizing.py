"""Fast batch tokenization that caches the token IDs of each distinct word."""

import os
import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from airloom.llm.batches import lengths_to_offsets, utf8_bytes

# The cache resets when the chunk count, or the size of its token IDs and chunk bytes, exceeds its limit (about 100 MB).
_CACHED_CHUNKS = 1_500_000
_CACHED_BYTES = 48 << 20
_CHUNKS_PER_STEP = 1 << 15
_CHUNKS_PER_CALL = 256

_SLOT_BITS = 22
_KEY_BYTES = 15
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_lookup_table(string.ascii_letters.encode())
# Leading UTF-8 bytes of all whitespace characters (under any definition) and of special tokens.
_NO_WORD_START = _byte_lookup_table(
    bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]) + b"<["
)


class ChunkedEncoder:
    """Encodes texts as lists of token IDs, passing only uncached chunks to ``encode_chunks``.

    Texts are split before a space or line feed that precedes a word, and between a letter and a comma or period.
    The tokenizer must always split at these boundaries too, as those with word-level pre-tokenization do.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], pa.ListArray]):
        self._encode_chunks = encode_chunks
        self._cache = _ChunkCache()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = utf8_bytes(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        padded = data.tobytes() + bytes(16)
        starts = range(0, len(chunk_offsets), _CHUNKS_PER_STEP)
        ids = pa.concat_arrays(
            [
                self._encode(padded, chunk_offsets[i : i + _CHUNKS_PER_STEP + 1])
                for i in starts
            ]
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(chunk_offsets, text_offsets)), ids.values
        )

    def _encode(self, data: bytes, offsets: np.ndarray) -> pa.ListArray:
        if self._cache.is_full():
            self._cache = _ChunkCache()
        entries, misses = self._cache.enter(data, offsets)
        self._cache.add_ids(
            self._encode_chunks(
                [chunk.decode() for chunk in _extract_chunks(data, offsets, misses)]
            )
        )
        return self._cache.ids_of(entries)


class _ChunkCache:
    """A linear-probing hash table of chunks with vectorized lookups.

    A ``dict`` would need a Python object for every word in the corpus. Instead, each key is two integers holding
    the bytes and length of a short chunk, or a sequential ID for the rare long one. Entry 0 marks an empty slot.
    """

    def __init__(self):
        capacity = _CACHED_CHUNKS + _CHUNKS_PER_STEP + 1
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._heads, self._tails = np.zeros((2, capacity), np.uint64)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._ids = np.empty(_CACHED_BYTES // 4, np.int32)
        self._size = 1
        self._long_chunks = {}
        self._long_bytes = 0

    def is_full(self) -> bool:
        return (
            self._size > _CACHED_CHUNKS
            or 4 * int(self._offsets[self._size]) + self._long_bytes > _CACHED_BYTES
        )

    def enter(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up or insert chunks. Return their entries and the indices of new chunks, which need ``add_ids`` next."""
        heads, tails = self._keys(data, offsets)
        pending = np.arange(len(heads))
        entries = np.empty_like(pending)
        misses = [pending[:0]]
        hashes = heads * _HASH_MULTIPLIER + tails
        slots = ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS).view(
            np.int64
        )
        while len(pending):
            # When chunks collide on an empty slot, the last write wins.
            candidates = np.flatnonzero(self._slots[slots] == 0)
            self._slots[slots[candidates]] = candidates
            inserted = candidates[self._slots[slots[candidates]] == candidates]
            self._slots[slots[inserted]] = new_entries = self._size + np.arange(
                len(inserted)
            )
            self._heads[new_entries], self._tails[new_entries] = (
                heads[inserted],
                tails[inserted],
            )
            self._size += len(inserted)
            misses.append(pending[inserted])

            entries[pending] = probed = self._slots[slots].astype(np.int64)
            collisions = np.flatnonzero(
                (self._heads[probed] != heads) | (self._tails[probed] != tails)
            )
            pending = pending[collisions]
            heads = heads[collisions]
            tails = tails[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)
        return entries, np.concatenate(misses)

    def add_ids(self, token_ids: pa.ListArray) -> None:
        first_entry = self._size - len(token_ids)
        n_used = self._offsets[first_entry]
        new_ids = token_ids.values.to_numpy()
        if n_used + len(new_ids) > len(self._ids):
            self._ids = np.resize(self._ids, n_used + len(new_ids))
        self._ids[n_used : n_used + len(new_ids)] = new_ids
        self._offsets[first_entry : self._size + 1] = (
            n_used + token_ids.offsets.to_numpy()
        )

    def ids_of(self, entries: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self._offsets[: self._size + 1], self._ids
        ).take(entries)

    def _keys(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths = offsets[:-1], np.diff(offsets)
        u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        heads = u64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        tails = (
            u64_view[starts + 8] & _BYTE_PREFIX_MASKS.take(lengths - 8, mode="clip")
        ) << 8 | lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > _KEY_BYTES)
        heads[long_idx], tails[long_idx] = [
            self._serial_number(chunk)
            for chunk in _extract_chunks(data, offsets, long_idx)
        ], 0
        return heads, tails

    def _serial_number(self, chunk: bytes) -> int:
        if chunk not in self._long_chunks:
            self._long_chunks[chunk] = len(self._long_chunks)
            self._long_bytes += len(chunk) + 128
        return self._long_chunks[chunk]


def _extract_chunks(
    data: bytes, offsets: np.ndarray, indices: np.ndarray
) -> list[bytes]:
    return [
        data[start:stop]
        for start, stop in zip(offsets[indices].tolist(), offsets[indices + 1].tolist())
    ]


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary[separators] = ~_NO_WORD_START[data[separators + 1]]
    # Don't split on a text's trailing separator: the following byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[before_punctuation + 1] = _LETTER[data[before_punctuation]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def tokenizers_encoder(
    definition: str, parse_special_tokens: bool = True
) -> ChunkedEncoder:
    """Build an encoder from the contents of a ``tokenizers`` JSON file. The encoder adds no special tokens.

    If ``parse_special_tokens`` is false, special token strings in the input are encoded as plain text.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not parse_special_tokens
    # Chunks are encoded in batches, each followed by a sentinel. It spans a chunk boundary, so no chunk contains it.
    sentinel = "\0a,\1"
    tokenizer.add_tokens([AddedToken(sentinel, normalized=False)])
    sentinel_id = tokenizer.token_to_id(sentinel)

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        joined = (
            sentinel.join(chunks[start : start + _CHUNKS_PER_CALL]) + sentinel
            for start in starts
        )
        encoded = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in joined
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        is_token = ids != sentinel_id
        return pa.ListArray.from_arrays(
            np.append(0, lengths_to_offsets(is_token)[1:][~is_token]), ids[is_token]
        )

    return ChunkedEncoder(encode_chunks)
