"""Convert raw documents to token ids: quality filtering, line dedup, near-dedup, decontamination and encoding.

Each stage consumes the output of the previous one. Every stage except the last preserves the input
columns. An empty input produces an empty output at every stage.

Usage: spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.decontamination import find_contamination
from smeltery.llm.line_dedup import remove_repeated_runs
from smeltery.llm.near_dedup import group_near_duplicates
from smeltery.llm.pieces import Vocabulary, encode_texts
from smeltery.llm.quality import evaluate_quality
from smeltery.llm.queries import read_table
from smeltery.session import build_session
from smeltery.workspace import materialize


def _alias_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Alias all but ``required_columns`` by position, so an operator's output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name.lower() in required_columns else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _filter_and_restore_columns(
    result: DataFrame, aliased_df: DataFrame, docs: DataFrame, condition: Column | str
) -> DataFrame:
    """Filter an operator's ``result`` by ``condition`` and restore the original columns of ``docs``."""
    return result.filter(condition).select(*aliased_df.columns).toDF(*docs.columns)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or outside its perplexity range."""
    aliased_df = _alias_passthrough_columns(docs, "doc_id", "text", "lang")
    return _filter_and_restore_columns(
        evaluate_quality(aliased_df), aliased_df, docs, "kept"
    )


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen line sequences and passages, and update ``n_chars`` for modified texts.

    A document is dropped if all its lines are removed. Null and empty texts have no lines and are kept.
    """
    aliased_df = _alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    deduped_df = remove_repeated_runs(aliased_df)
    if "n_chars" in aliased_df.columns:
        is_modified = "n_removed_lines > 0 OR size(removed_passages) > 0"
        deduped_df = deduped_df.withColumn(
            "n_chars", F.expr(f"if({is_modified}, length(text), n_chars)")
        )
    return _filter_and_restore_columns(
        deduped_df, aliased_df, docs, "n_removed_lines = 0 OR n_removed_lines < n_lines"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, dropping any duplicate rows.

    Each null or empty text forms its own group.
    """
    aliased_df = _alias_passthrough_columns(docs, "doc_id", "text")
    return _filter_and_restore_columns(
        group_near_duplicates(aliased_df, drop_repeated_rows=True),
        aliased_df,
        docs,
        "kept",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the ``benchmark`` table. Null and empty texts are kept."""
    aliased_df = _alias_passthrough_columns(docs, "text")
    flagged_df = find_contamination(
        aliased_df, read_table(spark, data_dir, "benchmark")
    )
    return _filter_and_restore_columns(flagged_df, aliased_df, docs, "NOT contaminated")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents, adding ``ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Existing columns with those names are replaced. A null text is treated as empty and has no ids.
    """
    return encode_texts(docs, Vocabulary(), verify=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
