"""Order MinHash sketches of word shingles.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each shingle is labelled with
its occurrence number. Each hash table selects the few labelled shingles with the lowest hashes and lists them in
text order, so two texts share a bucket only if the selected shingles match in both content and order.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from airloom.llm.batches import segment_positions, split_words

_HASH_BATCH_SIZE = 1 << 20
# The increment and multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def rehash_repeated_shingles(shingles: np.ndarray) -> np.ndarray:
    """Assign a distinct hash to each occurrence of a shingle after the first."""
    sorted_hashes = np.sort(shingles)
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    if is_first.all():
        return shingles
    occurrence = np.empty_like(shingles)
    occurrence[np.argsort(shingles, kind="stable")] = segment_positions(
        np.bincount(np.cumsum(is_first) - 1)
    )
    return np.where(occurrence == 0, shingles, _mix_hash(shingles + occurrence * _STEP))


@dataclass(frozen=True)
class OrderMinHash:
    """Hash texts into LSH buckets, with a per-table collision probability of about ``s ** picks`` at similarity ``s``.

    With the defaults, the false negative rate is below 0.1% at a similarity of 0.8.
    """

    shingle_words: int = 5
    picks: int = 6
    tables: int = 32
    seed: int = 0

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Hash the sliding windows of lowercased words in each text. A text shorter than a window is one shingle."""
        words, offsets = split_words(pc.utf8_lower(texts))
        encoded = words.cast(pa.binary()).dictionary_encode()
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        # Zero-pad each text so its windows do not cross into the next one.
        width = self.shingle_words
        n_words = np.diff(offsets)
        padded = np.insert(
            word_hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], width), 0
        )
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            window_hashes = (
                window_hashes * _STEP + padded[shift : shift + len(window_hashes)]
            )
        window_hashes = _mix_hash(window_hashes)
        starts = offsets[:-1] + width * np.arange(len(n_words))
        counts = np.maximum(n_words - width + 1, 1)
        return [
            window_hashes[start : start + count] for start, count in zip(starts, counts)
        ]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return a text's LSH buckets. Short texts also get a two-shingle sketch, as ``picks`` is too strict for them."""
        rehashed = rehash_repeated_shingles(shingles)
        if len(rehashed) >= 3 * self.picks:
            return self._sketch(rehashed, self.picks)
        return np.unique(
            [
                self._sketch(rehashed, min(picks, len(rehashed)))
                for picks in (self.picks, 2)
            ]
        )

    def _sketch(self, hashes: np.ndarray, picks: int) -> np.ndarray:
        table_multipliers = self._multipliers[: self.tables]
        position_multipliers = self._multipliers[-picks:]
        tables_per_batch = max(_HASH_BATCH_SIZE // len(hashes), 1)
        min_hash_indices = [
            np.sort(
                np.argpartition(
                    table_multipliers[start : start + tables_per_batch, None] * hashes,
                    picks - 1,
                )[:, :picks]
            )
            for start in range(0, self.tables, tables_per_batch)
        ]
        return (
            hashes[np.concatenate(min_hash_indices)] @ position_multipliers
            + table_multipliers
        ).view(np.int64)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers: one per table to rank the shingles, and one per sketch position."""
        return (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.tables + self.picks + 1, dtype=np.uint64
            )
            | 1
        )
