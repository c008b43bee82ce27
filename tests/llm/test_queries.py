"""Test the queries against their reference SQL, and the corpus pipeline end to end."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airloom.llm import queries, sql
from airloom.llm.tables import SCHEMAS, read_table, tokenizer_file
from airloom.sources.scratch import materialize
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, run_sql, with_conflicting_columns


def write_corpus(data_dir, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.archived_pages, sql.ARCHIVED_PAGES),
        (queries.embedding_groups, sql.EMBEDDING_GROUPS),
        (queries.language_model_scores, sql.UNIGRAM_SCORES),
        (queries.quality_verdicts, sql.TEXT_STATISTICS),
        (queries.secret_findings, sql.SECRET_COUNTS),
        (queries.bpe_round_trip, sql.TEXT_DIGESTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql_and_handles_empty_tables(
    spark, small_dir, tmp_path, query, statement
):
    expected = run_sql(statement, small_dir)
    assert_same_rows(query(spark, small_dir).select(expected.column_names), expected)
    assert not query(spark, write_corpus(tmp_path)).collect()


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    def make_document(doc_id, text):
        return doc_id, text, None, "made up", len(text) if text else None

    clean = [make_document(n, generate_text(n, 60)) for n in range(20)] + [
        make_document(None, generate_text(99, 6000))
    ]
    # The low-quality documents and the password are synthetic test data.
    low_quality = [
        make_document(n, generate_text(n, 60).replace(" ", "## "))
        for n in range(20, 40)
    ]
    low_quality += [make_document(40, None), make_document(41, "")]
    duplicates = [
        clean[0],
        make_document(50, clean[1][1]),
        make_document(51, clean[2][1] + " more"),
    ]
    leaked, redacted = (
        make_document(60, f"{generate_text(60, 30)} {secret} end")
        for secret in ("password=made-up-1", "[REDACTED]")
    )
    labels = [(n, int(n < 20), 0) for n in range(5, 35)]
    data_dir = write_corpus(
        tmp_path, documents=[*clean, *low_quality, *duplicates, leaked], labels=labels
    )

    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "findings", "row", "kept"
    )
    expected_by_stage = [
        [*clean, *duplicates, leaked],
        [*clean, leaked],
        [*clean, redacted],
    ]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert_same_rows(docs, [row + ("other",) * 3 for row in rows])

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER_FILE))
    chunks = []
    for doc_id, text, *_ in expected_by_stage[-1]:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        chunks += [
            (doc_id, start, zlib.crc32(ids[start : start + 4096]))
            for start in range(0, len(ids), 4096)
        ]
    assert_same_rows(
        corpus_pipeline.pack_sequences(spark, docs, data_dir).select(
            "doc_id", "start", "ids_crc32"
        ),
        chunks,
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_corpus(tmp_path)).collect()
