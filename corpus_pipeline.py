"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the previous stage's output. Intermediate results are written to Parquet and read
back, so losing an executor never recomputes earlier stages. All stages except the last preserve the
input schema, including any extra columns, and all stages accept an empty table. Every stage
processes each text in full, without truncation, in time linear in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.decontamination import drop_contaminated
from threadmill.llm.frames import StepScratch, keep
from threadmill.llm.language import fit_language_model, filter_by_language_score
from threadmill.llm.minhash import SimilarityConfig
from threadmill.llm.mixing import assign_cyclic_weights, mix
from threadmill.llm.near_duplicates import drop_near_duplicates
from threadmill.llm.queries import (
    MIX_LIMITS,
    SOURCE_WEIGHTS,
    read_documents,
    read_table,
)
from threadmill.llm.secret_scan import BlobLedger, redact


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the ``lang`` column.

    Null texts and texts without letters are dropped. A null ``lang`` excludes a row from training but does
    not drop it. If no row has a language label, scoring is skipped and every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID in each group.

    A repeated ID is kept once. Texts without words are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that copy or paraphrase an item in the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for changed texts, keeping all rows, including nulls and duplicates.

    If ``spark.threadmill.secret_ledger`` is set to a directory, texts scanned by an earlier run are not rescanned.
    """
    return redact(docs, BlobLedger(spark), length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; ``copy`` numbers the copies of each document.

    Null counts as a separate source, texts without words are dropped, and duplicate rows are sampled together.
    An existing ``copy`` column is overwritten.
    """
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_LIMITS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with StepScratch(spark, "pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
