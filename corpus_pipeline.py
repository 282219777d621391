"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns. ``run`` returns the packing plan, and ``write_training_set``, which also runs when this
file is executed as a script, writes the tokenized sequences.
"""

import argparse
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendrank.llm.near_dedup import drop_near_duplicates
from trendrank.llm.packing import assemble_sequences, pack_pieces
from trendrank.llm.pii import find_pii, fit_pii
from trendrank.llm.pii_examples import generate_annotated_examples
from trendrank.llm.queries import SEQUENCE_TOKENS, packing_plan, token_pieces
from trendrank.llm.suffix_dedup import remove_duplicate_substrings
from trendrank.llm.tables import read_documents, read_labels
from trendrank.llm.toxicity import fit_toxicity, score_toxicity
from trendrank.session import build_session
from trendrank.sinks.output import current_path, publish_files
from trendrank.storage import Folder, materialize, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    model = fit_toxicity(
        read_documents(spark, sf_dir),
        read_labels(spark, sf_dir, "toxic"),
        flag_grades=3,
    )
    return (
        score_toxicity(_wrap_original_rows(docs), model)
        .filter("NOT is_toxic")
        .select("given.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group and drop duplicate rows. Texts without words are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also appear in an earlier document.

    Documents that become empty are dropped. Unchanged documents are kept, even if their text is null or empty.
    """
    is_unchanged = F.size("removed_spans") == 0
    deduped_df = remove_duplicate_substrings(
        _wrap_original_rows(docs), min_bytes=50
    ).filter(is_unchanged | (F.col("kept_text") != ""))
    return _restore_rows_with_text(deduped_df, ~is_unchanged, F.col("kept_text"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null texts stay null."""
    pii_df = find_pii(
        _wrap_original_rows(docs), fit_pii(generate_annotated_examples(spark))
    )
    return _restore_rows_with_text(pii_df, F.size("spans") > 0, F.col("redacted"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every row a position in a 2,048-token sequence. Null texts are treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet tables."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    previous_tables = []
    with scratch_tables(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
            scratch.drop(*previous_tables)
            previous_tables = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def write_training_set(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write each cleaning stage's output, the ``sequences`` of token ids and a ``report``, and return the report.

    Each is published atomically as a Parquet table in ``output/<name>/current``. A rerun resumes after the last
    published table, so use a new ``output`` if the documents change. The report has ``n_rows`` and ``n_bytes`` (of
    text or token ids) after each ``stage``, with ``step`` giving the stage order.
    """
    origin = {"input": Folder(spark, sf_dir).path}
    if Folder(spark, output).create().settle("_origin.json", lambda: origin) != origin:
        raise ValueError(f"{output} holds the tables of another corpus")

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table_path = current_path(f"{output}/{name}")
        if not Folder(spark, table_path).exists():
            publish_files(compute(), f"{output}/{name}", "parquet")
        return spark.read.parquet(table_path)

    docs = read_documents(spark, sf_dir)
    contents = {"input": docs.select("text")}
    for name, stage in STAGES[:-1]:
        docs = load_or_compute(name, partial(stage, spark, docs, sf_dir))
        contents[name] = docs.select("text")
    sequences = load_or_compute(
        "sequences",
        lambda: assemble_sequences(pack_pieces(token_pieces(docs), SEQUENCE_TOKENS)),
    )
    return load_or_compute(
        "report", partial(_sizes, contents | {"sequences": sequences.select("ids")})
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed sequences of token ids."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with the Parquet tables documents and labels",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results; a rerun resumes in it"
    )
    args = parser.parse_args(argv)
    write_training_set(
        build_session("corpus-pipeline"), args.data_dir, args.output
    ).orderBy("step").show()


def _sizes(contents: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``step, stage, n_rows, n_bytes`` row for each single-column DataFrame."""
    agg_exprs = (
        "count(*) AS n_rows",
        "coalesce(sum(octet_length(content)), 0) AS n_bytes",
    )
    size_dfs = (
        df.toDF("content").selectExpr(
            f"{step} AS step", f"'{stage}' AS stage", *agg_exprs
        )
        for step, (stage, df) in enumerate(contents.items())
    )
    return reduce(DataFrame.union, size_dfs)


def _wrap_original_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a ``given`` struct, so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))


def _restore_rows_with_text(
    df: DataFrame, is_changed: Column, text: Column
) -> DataFrame:
    """Unpack the original rows from ``given``, updating ``text`` and ``n_chars`` where ``is_changed`` is true."""
    columns = {name: F.col("given")[name] for name in df.schema["given"].dataType.names}
    for name, new_value in (("text", text), ("n_chars", F.length(text))):
        if name in columns:
            columns[name] = F.when(is_changed, new_value).otherwise(columns[name])
    return df.select(*(column.alias(name) for name, column in columns.items()))


if __name__ == "__main__":
    main()
