"""Test tree-reduction BPE against tiktoken, and chunked encoding against whole-text encoding."""

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airloom.llm import bpe, tokenizing
from airloom.llm.tables import tokenizer_file
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = [
        *"ab Z9'.,  \n\n\t\r\x1c\x85\u00a0\u2028é\u0301Σ😀中",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


@settings(deadline=None, max_examples=300)
@given(st.text("ab", max_size=60), st.integers(0, 60), st.integers(0, 1000))
def test_join_matches_whole_text_encoding_for_any_split_and_ranks(
    text, split_index, seed
):
    multibyte_tokens = [
        bytes(token)
        for length in (2, 3, 4, 5)
        for token in product(b"ab", repeat=length)
    ]
    tokens = [b"a", b"b", *random.Random(seed).sample(multibyte_tokens, 35)]
    encoder = bpe.TreeEncoder(
        {token: rank for rank, token in enumerate(tokens)}, leaf_bytes=1
    )
    data = text.encode()
    assert encoder.join(
        encoder.reduce(data[:split_index]), encoder.reduce(data[split_index:])
    ) == encoder.merge(data)


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    reference = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(2000),
        generate_text(1, 400_000),
        "b" + "a" * 30_001,
        generate_text(2, 2000).replace(" ", ""),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded_df = bpe.encode(
        with_conflicting_columns(
            make_df(spark, TEXT_SCHEMA, rows), "ids", "decoded", "extra"
        ),
        ranks,
    )
    result = (
        bpe.decode(encoded_df.withColumn("kept_ids", encoded_df.ids), ranks)
        .toArrow()
        .to_pylist()
    )
    assert len(result) == len(rows)
    text_by_id = dict(rows)
    for row in result:
        text = text_by_id[row["doc_id"]] or ""
        assert (row["kept_ids"], row["decoded"], row["extra"]) == (
            reference.encode_ordinary(text),
            text.encode(),
            "other",
        )


@pytest.mark.parametrize(
    "member, character_class",
    [("a", r"\p{L}"), ("1", r"\p{N}"), ("!", r"[^\s\p{L}\p{N}]")],
)
def test_pretokenizer_character_classes_match_tiktoken(member, character_class):
    all_chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "class", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = set(bytes(reference.encode_ordinary("".join(all_chars))).decode())
    pretokenize = bpe.build_pretokenizer()
    assert not expected ^ {
        character
        for character in all_chars
        if len(pretokenize(member + character)) == 1
    }


def test_decode_replaces_unknown_ids_and_handles_empty_input(spark, ranks):
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, []), (2, [64, -1, None, 10**6, 65])],
    )
    assert dict(bpe.decode(ids_df, ranks).collect()) == {
        0: b"",
        1: b"",
        2: "a\ufffd\ufffd\ufffdb".encode(),
    }
    assert bpe.decode(
        bpe.encode(make_df(spark, TEXT_SCHEMA, []), ranks), ranks
    ).isEmpty()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("parse_special_tokens", [True, False])
def test_chunked_encoding_matches_whole_text_encoding_on_cache_overflow(
    name, parse_special_tokens, monkeypatch
):
    limits = {
        "_CACHED_BYTES": 40_000,
        "_CACHED_CHUNKS": 500,
        "_CHUNKS_PER_STEP": 50,
        "_SLOT_BITS": 10,
    }
    for limit, value in limits.items():
        monkeypatch.setattr(tokenizing, limit, value)
    reference = Tokenizer.from_file(tokenizer_file(name))
    reference.encode_special_tokens = not parse_special_tokens
    encoder = tokenizing.tokenizers_encoder(
        Path(tokenizer_file(name)).read_text("utf-8"), parse_special_tokens
    )
    texts = [*EDGE_CASE_TEXTS[1:], *generate_edge_case_texts(2000)]
    for batch in [
        [""],
        *(texts[start : start + 100] for start in range(0, len(texts), 100)),
    ]:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encoder(pa.array(batch)).to_pylist() == expected
