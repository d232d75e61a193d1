"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import filesystem
from salesmart.llm import packing, quality_rules, token_totals
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.near_duplicates import cluster_near_duplicates
from salesmart.llm.pii import find_pii
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.suffix_tree import score_documents
from salesmart.llm.tasks import held_out
from salesmart.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from salesmart.llm.toxicity_training import fit_toxicity
from salesmart.workspace import create_scratch_folder

# (number of folds, index of the held-out fold) for each model.
TOXICITY_FOLD = (5, 0)
LANGUAGE_MODEL_FOLD = (7, 2)
# PII types that are reported regardless of context.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(filesystem.join(data_dir, f"{table_name}.parquet"))


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the grammar-based toxicity model, excluding the held-out labels."""
    return fit_toxicity(docs, labels.filter(~held_out(*TOXICITY_FOLD)))


def chunk_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk the documents, adding a CRC-32 of each chunk's token ids."""
    return packing.tokenize_and_chunk(docs).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir)
    model = build_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(*TOXICITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    return packing.pack(
        chunk_with_checksums(read_table(spark, data_dir)).drop("token_ids")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and sentences, listing each text's removed spans as ``start:end``."""
    deduplicated = remove_repeats(read_table(spark, data_dir))
    return deduplicated.withColumn(
        "removed", _format_spans(F.col("removed"), "start", "end")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII types."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    fields = ("kind", "start", "end")
    return find_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(
            _format_spans(filter_spans_by_kind(*BASE_PII_KINDS), *fields), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), *fields).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that each document matches or contains."""
    license_matches = scan_licenses(read_table(spark, data_dir))
    return license_matches.withColumn("licenses", F.array_join("licenses", ","))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    return cluster_near_duplicates(read_table(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the token counts of all documents to a new ledger and return its totals."""
    ledger = token_totals.TokenLedger(
        spark, create_scratch_folder(spark, "token-ledger")
    )
    counts = token_totals.count_tokens(read_table(spark, data_dir))
    ledger.commit("documents", token_totals.inserted(counts))
    return ledger.totals()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its base and current policy results."""
    ledger = quality_rules.build_quality_ledger(read_table(spark, data_dir))
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fitted on the training split."""
    scores = score_documents(
        read_table(spark, data_dir), ~held_out(*LANGUAGE_MODEL_FOLD)
    )
    metric_columns = scores.drop("doc_id", "training").columns
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), *metric_columns
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.item_id", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted_spans, ",")
