"""Queries that run each operator on a full table in a data directory, with large outputs reduced to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm import bpe
from trendrank.llm.licenses import scan_licenses
from trendrank.llm.near_dedup import find_near_duplicates
from trendrank.llm.packing import pack_pieces
from trendrank.llm.pieces import tokenize_into_pieces
from trendrank.llm.pii import find_pii, fit_pii
from trendrank.llm.pii_examples import generate_annotated_examples
from trendrank.llm.pii_patterns import STRICT_FORMATS
from trendrank.llm.pivot_index import build_pivot_index, quantize, top_inner_products
from trendrank.llm.quality import fit_quality, score_quality
from trendrank.llm.suffix_dedup import remove_duplicate_substrings
from trendrank.llm.tables import (
    read_documents,
    read_embeddings,
    read_labels,
    tokenizer_file,
)
from trendrank.llm.tasks import coalesce_for_write
from trendrank.llm.toxicity import fit_toxicity, score_toxicity
from trendrank.llm.vp_tree import build_trees, nearest_neighbours

SEQUENCE_TOKENS = 2048

# Brute-force equivalent of ``exact_top_k`` in DuckDB SQL.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of the remainder."""
    return coalesce_for_write(
        remove_duplicate_substrings(read_documents(spark, data_dir), min_bytes=50)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    model = fit_quality(
        docs, read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(
        build_trees(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its expected and median severity (0 to 3)."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic"), flag_grades=3)
    return score_toxicity(docs, model).select(
        "doc_id", "is_toxic", "score", "severity", "grade"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the strict-format matches, plus all spans."""
    pii_df = find_pii(
        read_documents(spark, data_dir), fit_pii(generate_annotated_examples(spark))
    )
    count_exprs = (
        f"bigint(size(filter(strict_spans.kind, its -> its = '{kind}'))) AS n_{kind}"
        for kind in STRICT_FORMATS
    )
    return pii_df.select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(_format_spans("strict_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 integer inner products for each vector whose id is divisible by 20."""
    vectors = quantize(read_embeddings(spark, data_dir), scale=64)
    return top_inner_products(
        build_pivot_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's license mentions, and the labels of its mentions and license notices."""
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(array_sort(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, returning each piece's position and token id checksum."""
    return packing_plan(read_documents(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.8
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize each document with byte-level BPE, append end token 0, and split it into pieces that fit a sequence."""
    return tokenize_into_pieces(
        docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, shuffling checksums instead of token ids."""
    return pack_pieces(
        token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def _format_spans(spans_col: str) -> Column:
    return F.expr(
        f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )
