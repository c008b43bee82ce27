"""Test the separator scan on token files with known document lengths."""

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from airloom.llm import token_counts
from tests.compare import assert_same_rows

# The two bytes of END also appear across the boundary between adjacent OTHER tokens.
END, OTHER = 0x0102, 0x0201


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 1 << 20)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_STRETCH", 4)
    files = {
        "a 1%.bin": ([0, 0, 4, 6, 150, 0, 13, 6, 6], 0),
        "b.bin": ([3], 40),
        "c.bin": ([], 9),
        "d.bin": ([], 0),
    }
    expected = []
    for name, (lengths, n_trailing) in files.items():
        ids = []
        for ordinal, length in enumerate(lengths):
            expected.append((name, ordinal, len(ids), length, True))
            ids += [OTHER] * length + [END]
        if n_trailing:
            expected.append((name, len(lengths), len(ids), n_trailing, False))
        (tmp_path / name).write_bytes(
            np.array(ids + [OTHER] * n_trailing, dtype).tobytes()
            + b"\2" * bool(n_trailing)
        )
    counts = token_counts.count_tokens(spark, str(tmp_path), END, dtype, block_tokens)
    assert_same_rows(
        counts.withColumn("file", substring_index("file", "/", -1)), expected
    )


def test_handles_empty_directory_and_rejects_out_of_range_end_id(spark, tmp_path):
    assert token_counts.count_tokens(spark, str(tmp_path), END).isEmpty()
    with pytest.raises(ValueError, match="does not fit"):
        token_counts.count_tokens(spark, str(tmp_path), 70_000)
