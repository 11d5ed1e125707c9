"""The corpus operators applied to the tables of a folder.

Each function takes the session and a folder with ``documents.parquet`` or,
for web archives, ``pages.parquet``.  Where they need them, functions also
read ``labels.parquet`` and ``benchmark.parquet``.
Vocabulary files are read from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import (
    decontamination,
    license_scan,
    line_dedup,
    ngram_join,
    packing,
    pairwise_quality,
    periodic_runs,
    quality_rules,
    ranked_search,
    repeated_passages,
    token_counts,
    toxic_passages,
    web_archives,
)
from obsflow.session import run_folder

SEQUENCE_LENGTH = 4096


def _read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    found = quality_rules.apply_rules(_read(spark, folder, "documents", "doc_id", "text"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the numbers of its lines that an earlier line repeats."""
    documents = _read(spark, folder, "documents", "doc_id", "text")
    repeated = line_dedup.repeated_lines(documents).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line_no")).alias("removed_lines")
    )
    lines = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return lines.join(repeated, "doc_id", "left").select(
        "doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines")
    )


def _scored(spark: SparkSession, folder: str, operator, label: str, folds: int, held_out: int) -> DataFrame:
    documents = _read(spark, folder, "documents", "doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    labels = _read(spark, folder, "labels", "doc_id", label).toDF("doc_id", "label").where(fold != held_out)
    scores = operator.score_documents(documents, operator.train(documents, labels))
    return scores.select(
        "doc_id",
        (fold == held_out).alias("held_out"),
        "score",
        (F.col("score") >= operator.CUT).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    return _scored(spark, folder, pairwise_quality, "quality", 5, 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    return _scored(spark, folder, toxic_passages, "toxic", 4, 2)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur twice."""
    documents = _read(spark, folder, "documents", "doc_id", "text")
    kept = repeated_passages.remove_spans(documents, repeated_passages.repeated_spans(documents))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one sequence."""
    path = _vocabulary("piece_bpe_32k.model")
    counts = token_counts.count_tokens(
        _read(spark, folder, "documents", "doc_id", "text"), lambda: token_counts.PieceCounter.from_file(path)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_LENGTH)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Place every token of ``documents`` into sequences of 4096."""
    path = _vocabulary("word_bpe_49k.json")
    pieces = packing.cut_documents(documents, lambda: packing.WordEncoder.from_file(path), SEQUENCE_LENGTH)
    return packing.pack(pieces, SEQUENCE_LENGTH)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(_read(spark, folder, "documents", "doc_id", "text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in the documents."""
    return license_scan.find_licenses(
        _read(spark, folder, "documents", "doc_id", "text"), license_scan.known_digests(spark)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return decontamination.contaminated(
        _read(spark, folder, "documents", "doc_id", "text"), _read(spark, folder, "benchmark", "item_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(_read(spark, folder, "documents", "doc_id", "text"), percent=90, size=3)


def repetition_report(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests.

    ``runs_sha256`` digests all runs, one ``start,length,period`` line each,
    and ``collapsed_sha256`` the text with one period of each run.
    """
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.expr("transform(runs, r -> struct(r.length, -r.start as start, -r.period as period))"))
    lines = F.array_join(F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC archives and list the records read back."""
    path = run_folder(spark, "archives")
    pages = _read(spark, folder, "pages", "page_id", "url", "html")
    web_archives.write_archives(pages.toDF("record_id", "url", "payload"), path)
    return web_archives.read_records(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = ranked_search.build_index(_read(spark, folder, "documents", "doc_id", "text"))
    return ranked_search.search(index, _read(spark, folder, "benchmark", "item_id", "text"), 10)
