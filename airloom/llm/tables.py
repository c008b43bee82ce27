"""Read corpus tables with explicit schemas and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from airloom.sources.folder import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark's minimum input split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet``, repartitioning it if it is too small to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < n_cores
        and Folder(spark, path).size() < n_cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(n_cores)
    return df


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
