"""Access to the corpus Parquet tables and tokenizer files. Each table is stored at ``<data_dir>/<name>.parquet``."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the labels table as ``doc_id, label``, using column ``name`` (``quality`` or ``toxic``) as the label."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(name).alias("label")
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any ``doc_id``, including null, is duplicated. If so, it is not a safe grouping key."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
