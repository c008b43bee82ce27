"""Banded longest common subsequence (LCS) alignment, storing one row of the band as an integer bit vector.

Uses the recurrence from Hyyrö, "Bit-parallel LCS-length computation revisited" (2004).
"""

from collections.abc import Hashable, Sequence


def count_banded_matches(
    first: Sequence[Hashable], second: Sequence[Hashable], min_matches: int
) -> int:
    """Return the LCS length if it is at least ``min_matches``, otherwise some value below ``min_matches``.

    The threshold limits how many elements an alignment can skip, so only a band around the diagonal is computed.
    """
    lower_width = len(first) - min_matches
    upper_width = len(second) - min_matches
    if min(lower_width, upper_width) < 0:
        return 0
    width = lower_width + upper_width + 1
    band_mask = (1 << width) - 1
    high_bit = 1 << width - 1
    # A zero bit in the row marks a column where the LCS length increases.
    row, matches = band_mask, 0
    # Maps each element of the second sequence to a column offset and a bitmask of its in-band positions from there.
    match_masks: dict[Hashable, tuple[int, int]] = {}
    for band_end in range(len(first) + upper_width):
        band_start = band_end - width + 1
        if band_end < len(second):
            offset, mask = match_masks.get(second[band_end], (band_end, 0))
            if offset < band_start:
                mask >>= band_start - offset
                offset = band_start if mask else band_end
            match_masks[second[band_end]] = offset, mask | 1 << band_end - offset
        if band_end >= upper_width:
            offset, mask = match_masks.get(
                first[band_end - upper_width], (band_start, 0)
            )
            match_bits = row & (
                mask << offset - band_start
                if offset >= band_start
                else mask >> band_start - offset
            )
            row = (row + match_bits | row - match_bits) & band_mask
            matches += ~row & 1
            row = row >> 1 | high_bit
    return matches + width - row.bit_count()
