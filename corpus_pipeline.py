"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``documents``. Results are materialized in the cluster's shared checkpoint directory, so
losing an executor never causes an earlier stage to be recomputed.

Nulls, duplicate rows and extra columns pass through a stage unless its docstring says otherwise. Texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from airloom.llm import quality
from airloom.llm.near_duplicates import drop_near_duplicates
from airloom.llm.queries import packing_plan
from airloom.llm.secret_scan import SecretLedger, redacted
from airloom.llm.tables import read_table
from airloom.sources.scratch import materialize, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from ``labels``, including null and empty texts."""
    return quality.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping one row per group with the lowest ID."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials and update ``n_chars``. No rows are dropped, and rows without findings are unchanged."""
    input_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    scanned_df = SecretLedger(spark, create_scratch_folder(spark)).scan(input_df)
    redacted_df = scanned_df.withColumn("text", redacted(col("text"), col("findings")))
    n_chars = when(size("findings") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long one, a position in a sequence of at most 4,096 tokens."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
