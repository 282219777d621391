"""Small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t",
    "x",
    "\x00\x1f",
    "é€😀 漢字\u00a0\u2028end",
    "\ufeffmark",
    *["said twice"] * 2,
]

# Names that operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "ids",
    "start",
    "end",
    "span",
    "spans",
    "label",
    "labels",
    "digest",
    "bucket",
    "rank",
    "body",
    "kept",
    "tile",
    "pool",
    "given",
    "found",
    "value",
    "a.b",
    "Length",
    "shard",
    "vector",
    "dim",
    "is_toxic",
    "redacted",
)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def make_embeddings_df(
    spark: SparkSession, vectors: Iterable, ids: Iterable[int | None] | None = None
) -> DataFrame:
    vectors = list(vectors)
    ids = range(len(vectors)) if ids is None else ids
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def make_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    labels = list(labels)
    columns = {
        "doc_id": pa.array(range(len(labels)), pa.int64()),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def track_packed_row_counts(monkeypatch) -> list[int]:
    """Patch ``applyInArrow`` and return a list that collects the row count of each later shuffle between buckets."""
    counts = []
    original_apply = GroupedData.applyInArrow

    def apply_and_count(grouped_data, func, schema):
        result_df = original_apply(grouped_data, func, schema)
        if result_df.columns == ["bucket", "records"]:
            counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_and_count)
    return counts


class TextGenerator:
    """Generate reproducible random text from a random vocabulary."""

    def __init__(self, seed: int = 0, letters: str = string.ascii_lowercase + "éß"):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(letters, k=self.random.randint(2, 9)))
            for _ in range(3000)
        ]

    def words(self, n_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, k=n_words)

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.text(1)
        return " ".join(words)
