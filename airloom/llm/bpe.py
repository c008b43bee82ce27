"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid: the product of two is the encoding of their concatenated bytes. A token sequence is
the encoding of its own bytes if and only if every adjacent pair is, because the first merge across any
boundary would also occur for that pair in isolation. A product therefore only needs to re-encode a window
around the boundary. Once the window's first and last tokens are unchanged, all adjacent pairs are valid again
and no token outside the window can change.
"""

import base64
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from airloom.llm.batches import (
    map_arrow_column,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    segment_positions,
)
from airloom.llm.columns import sanitize_text
from airloom.llm.tokenizing import ChunkedEncoder

# The pre-tokenization pattern used to train the rank files. Tokens never span multiple matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of letters and numbers added after Unicode 16. tiktoken classifies them as neither.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_LEAF_BYTES = 8
_CUT_STEP = 64
_MAX_CACHED_BYTES = 16
_MAX_CACHED_WINDOWS = 1 << 17
_DECODE_FAN_IN = 64

Tokens = tuple[bytes, ...]


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a ``.tiktoken`` file with one base64 token and its rank per line. The rank is also the token id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode(documents_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``text`` with its token ``ids``, without a shuffle. Special tokens are encoded as ordinary text.

    All rows and other columns are preserved. Null or empty text produces no ids, and long texts or words
    are never truncated.
    """
    encoder = broadcast_with_worker_cache(
        documents_df.sparkSession, ranks, _build_encoder
    )
    return map_arrow_column(
        documents_df.withColumn("text", sanitize_text()),
        "text",
        "ids array<int>",
        encoder,
    )


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``ids`` with the ``decoded`` bytes, which may be invalid UTF-8 if the ids cover only part of a text.

    A null or empty list decodes to empty bytes. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    return map_arrow_column(
        encoded_df,
        "ids",
        "decoded binary",
        broadcast_with_worker_cache(encoded_df.sparkSession, ranks, _build_decoder),
    )


def build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a function that splits text into ``SPLIT_PATTERN`` matches using Unicode 16 character classes."""
    excluded_chars = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS
    )
    pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{excluded_chars}]]", SPLIT_PATTERN
    )
    split_ascii = regex.compile(SPLIT_PATTERN).findall
    split_unicode = regex.compile(pattern, regex.VERSION1).findall
    return lambda text: split_ascii(text) if text.isascii() else split_unicode(text)


class TreeEncoder:
    """BPE encoder that recursively encodes each half of a pre-token and combines the results."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = _LEAF_BYTES):
        self._ranks = ranks
        self._leaf_bytes = leaf_bytes
        self._split = build_pretokenizer()
        self._shared = {token: token for token in ranks}
        self._merge_short = lru_cache(_MAX_CACHED_WINDOWS)(self.merge)

    def encode_text(self, text: str) -> list[int]:
        """Encode text as token ids. A pre-token in the vocabulary is used directly, even if no merges produce it."""
        ranks, ids = self._ranks, []
        for pretoken in map(str.encode, self._split(text)):
            ids += (
                [ranks[pretoken]]
                if pretoken in ranks
                else map(ranks.get, self.reduce(pretoken))
            )
        return ids

    def reduce(self, data: bytes) -> Tokens:
        """Tokenize bytes by recursively encoding each half and joining the results."""
        if len(data) <= self._leaf_bytes:
            return self._merge_short(data)
        # Splitting at a fixed stride keeps tokens aligned in long runs of one byte, so the windows stay small.
        middle = len(data) // 2 // _CUT_STEP * _CUT_STEP or len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings, doubling the re-encoded window on each side until its outermost token is stable."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            data = b"".join(left[-n_left:] + right[:n_right])
            window = (
                self._merge_short(data)
                if len(data) <= _MAX_CACHED_BYTES
                else self.merge(data)
            )
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by repeatedly merging the lowest-rank adjacent pair, leftmost first on ties."""
        size, get_rank = len(data), self._ranks.get
        # Linked list indexed by start offset: the token's end (0 if none starts there) and the previous token's start.
        token_end = [*range(1, size + 1), 0]
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = token_end[start]
            if not middle or token_end[middle] != stop:
                continue
            token_end[start], token_end[middle], prev_start[stop] = stop, 0, start
            if start and (rank := get_rank(data[prev_start[start] : stop])) is not None:
                heappush(heap, (rank, prev_start[start], stop))
            if (
                stop < size
                and (rank := get_rank(data[start : token_end[stop]])) is not None
            ):
                heappush(heap, (rank, start, token_end[stop]))
        return tuple(
            [
                self._shared[data[start:stop]]
                for start, stop in enumerate(token_end)
                if stop
            ]
        )


def _build_encoder(ranks: dict[bytes, int]) -> ChunkedEncoder:
    encode_text = TreeEncoder(ranks).encode_text
    return ChunkedEncoder(
        lambda chunks: pa.array(map(encode_text, chunks), pa.list_(pa.int32()))
    )


def _build_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(rank, "\ufffd".encode()) for rank in range(unknown_id + 1)],
        pa.binary(),
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        leaves = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        return _tree_concatenate(
            leaves, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )

    return decode_batch


def _tree_concatenate(nodes: pa.Array, nodes_per_text: np.ndarray) -> pa.Array:
    """Concatenate adjacent nodes level by level, vectorized across texts, until each text has a single node."""
    while (nodes_per_text != 1).any():
        n_parents = np.maximum(-(-nodes_per_text // _DECODE_FAN_IN), 1)
        child_offsets = np.repeat(
            lengths_to_offsets(nodes_per_text)[:-1], n_parents
        ) + _DECODE_FAN_IN * segment_positions(n_parents)
        nodes = pc.binary_join(
            pa.ListArray.from_arrays(np.append(child_offsets, len(nodes)), nodes), b""
        )
        nodes_per_text = n_parents
    return nodes
