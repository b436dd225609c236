"""Queries that run each operator with its production parameters on the full tables in a data directory."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.alignment import TokenAlignment
from threadmill.llm.decontamination import flag_contaminated
from threadmill.llm.frames import keep
from threadmill.llm.katz import KatzModel
from threadmill.llm.language import fit_language_model, identify_languages
from threadmill.llm.minhash import SimilarityConfig
from threadmill.llm.mixing import assign_cyclic_weights, plan_mix
from threadmill.llm.near_duplicates import near_duplicate_groups
from threadmill.llm.quality_model import (
    extract_features,
    fit_quality_model,
    score_quality,
)
from threadmill.llm.quality_rules import evaluate_quality
from threadmill.llm.repeated_windows import remove_repeated_windows
from threadmill.llm.secret_scan import BASE_RULES, FORMAT_RULES, BlobLedger
from threadmill.llm.sentence_spans import remove_repeated_spans
from threadmill.llm.token_spans import TokenizerPair
from threadmill.llm.vector_search import VectorIndex, to_fixed_point
from threadmill.operators.skew import spread

SOURCE_WEIGHTS = (3, 1, 2)
MIX_LIMITS = {"total_share": 1.5, "max_epochs": 2.0}
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document belongs to this fold, based on the CRC32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the base rule matches.

    A base span covers the whole match, so for an assignment it runs from the name to the end of the value.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    findings = (
        BlobLedger(spark).scan(read_documents(spark, data_dir), rules=rules).findings
    )
    return findings.select(
        F.col("doc_id").cast("long"),
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz trigram model trained with one of seven folds held out."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model, scores = KatzModel.fit_and_score(documents, is_training=~held_out, order=3)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mix sized at 150% of the corpus, capped at two epochs per source."""
    documents = read_documents(spark, data_dir)
    plan = plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), **MIX_LIMITS
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% Jaccard similarity of word bigrams, and flag the document to keep in each group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document covered by duplicate 200-byte windows, with a digest of the remaining content."""
    return remove_repeated_windows(read_documents(spark, data_dir), window=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using a model trained with one of five folds held out."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        n_spans,
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    return remove_repeated_spans(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy or paraphrase of an item in the ``benchmark`` table, and identify the item."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using trees trained with one of five folds held out."""
    features = keep(extract_features(read_documents(spark, data_dir)))
    held_out = _in_fold(0, 5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = score_quality(features, fit_quality_model(features, labels))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the cascade of quality rules."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("rejected_by")


def token_links(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, returning statistics and a digest of the groups.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    tokenizers = TokenizerPair.read(
        tokenizer_path / "byte_bpe_50k.json", tokenizer_path / "piece_bpe_32k.model"
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("notation", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return TokenAlignment.of(
        read_documents(spark, data_dir), tokenizers
    ).link_statistics(digest)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth id in ``embeddings``, return the top five other vectors by fixed-point inner product."""
    vectors = to_fixed_point(read_table(spark, data_dir, "embeddings"), scale=256)
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )
