"""Predefined queries that run each operator on a data directory, summarizing large outputs as counts and digests.

The directory contains ``documents (doc_id, text, lang)``, ``pages (page_id, url, html)``, ``benchmark (item_id, text)``
and ``conversations (conv_id, turn, role, text)``, each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.chat import expand_by_length, extract_loss_text, parse_turns
from smeltery.llm.decontamination import find_contamination
from smeltery.llm.extraction import extract_main_text
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.line_dedup import remove_repeated_runs
from smeltery.llm.near_dedup import group_near_duplicates
from smeltery.llm.pieces import Vocabulary, decode_ids, encode_texts
from smeltery.llm.pii import detect_pii
from smeltery.llm.quality import QUALITY_METRICS, evaluate_quality
from smeltery.llm.urls import ALLOW, BLOCK, filter_urls, index_rules
from smeltery.tables import table_path
from smeltery.workspace import create_local_df

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def _digest(parts: Column | str, separator: str = ",") -> Column:
    return F.sha2(F.array_join(parts, separator), 256)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page and return its allow/block verdict and the matching rule."""
    index = index_rules(
        create_local_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    return filter_urls(read_table(spark, data_dir, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's effective license, and all its license notices as ``license:start:end``."""
    spans = F.transform(
        "license_spans",
        lambda span: F.concat_ws(":", span["license"], span["start"], span["end"]),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "license", "category", "coverage"),
        F.size("license_spans").cast("long").alias("n_notices"),
        F.array_join(spans, ",").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and perplexity, and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: matched word count, matched items, and ``start:end`` spans."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    spans = F.transform(
        "hit_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return overlap.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _digest("item_ids").alias("items_sha256"),
        "contaminated",
        F.array_join(spans, ",").alias("spans"),
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and list them as ``first line:last line:source``.

    Previously seen passages are also removed, and are listed as ``first word:last word:source``.
    """

    def format_removals(col_name: str, unit: str) -> Column:
        fields = (f"first_{unit}", f"last_{unit}", "source_doc_id")
        runs = F.transform(
            col_name, lambda run: F.concat_ws(":", *(run[field] for field in fields))
        )
        return F.array_join(runs, ",").alias(col_name)

    return remove_repeated_runs(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "text", "n_lines", "n_removed_lines"),
        format_removals("removed_runs", "line"),
        format_removals("removed_passages", "word"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary(model_path)
    return decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        *("doc_id", "n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, then hash the turns and trainable text parsed back from them."""
    short_digests, long_digests = map(_digest_examples, expand_by_length(turns))
    return short_digests.union(long_digests)


def _digest_examples(examples: DataFrame) -> DataFrame:
    loss_text = extract_loss_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_last"), parse_turns(F.col("text")))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(_digest(lines, "")).alias("turns_sha256"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", loss_text.alias("text"))))[
                "text"
            ],
            "",
        ).alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count_if("trainable").alias("n_examples"),
    )
    return conversations.select(
        *("conv_id", "n_turns", "turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        *("formatted_chars", "n_examples"),
    )


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``is_certain`` PII, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("pii_spans", lambda span: span["is_certain"])
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        _digest(format_spans(certain_spans)).alias("base_sha256"),
        F.array_join(format_spans("pii_spans"), ",").alias("spans"),
    )
