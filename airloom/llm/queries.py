"""Corpus operators exposed as ``(spark, data_dir)`` queries, with large outputs replaced by digests.

Queries that write data accept ``out_dir``, which defaults to a new folder under the cluster's shared checkpoint
directory. ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from airloom.llm import bpe, packing, quality, warc
from airloom.llm.capture_index import CaptureIndex
from airloom.llm.embedding_duplicates import embedding_components
from airloom.llm.lm_scoring import score_documents
from airloom.llm.near_duplicates import near_duplicate_classes
from airloom.llm.secret_scan import BASE_RULES, SecretLedger
from airloom.llm.tables import read_table, tokenizer_file
from airloom.sources.scratch import materialize, create_scratch_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Pages have no timestamp, and a fixed value avoids depending on the system clock.
CAPTURED_AT = datetime(2026, 4, 1)


def secret_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Locate credentials in each document. Reruns with the same ``out_dir`` process only new texts and rules.

    ``spans`` lists all findings as ``kind:start:end``. The counts and digest cover only base-rule findings.
    """

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    ledger = SecretLedger(
        spark, f"{out_dir or create_scratch_folder(spark)}/secret_ledger"
    )
    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    ranks = bpe.load_ranks(tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir))
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks
    )
    ids_digest = sha2(array_join(col("ids").cast("array<string>"), " "), 256)
    with_token_stats = encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": ids_digest}
    )
    return (
        bpe.decode(with_token_stats, ranks)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document, or each piece of a long one, a position in a sequence of at most 4,096 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the given documents as in ``packed_pieces``, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(
        documents, tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT
    )
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    captured_at: datetime = CAPTURED_AT,
) -> DataFrame:
    """Archive and index all pages, then look up each page by URL and summarize the WARC record that is read back."""
    out_dir = out_dir or create_scratch_folder(spark)
    pages = read_table(spark, data_dir, "pages")
    index = CaptureIndex(spark, f"{out_dir}/capture_index")
    index.build(warc.write_archives(pages, f"{out_dir}/warc", captured_at))
    return warc.read_records(index.captures_of(pages), f"{out_dir}/warc").select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at a cosine similarity of at least 0.95, its component, and whether to keep it."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 20% to measure generalization."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the fixed and learned rules, and any rejecting rule."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = materialize(quality.with_statistics(documents).drop("text"))
    rules = quality.learn_quality_rules(
        statistics, read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.with_verdict(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )
