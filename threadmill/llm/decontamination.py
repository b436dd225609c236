"""Benchmark decontamination by latent semantic retrieval.

Every document passage is projected into a latent space and compared with the benchmark passages by
cosine similarity. The few candidates are verified by their longest common subsequence with the item,
and loose paraphrases also against its answer. The whole benchmark shares one latent space. Its passages
are clustered in that space and broadcast, so no document text is shuffled.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm import latent
from threadmill.llm.frames import (
    ROW_KEY,
    StepScratch,
    keep,
    map_batches,
    row_key,
    sanitize_text,
)
from threadmill.llm.leak_search import ItemIndex, LeakOptions
from threadmill.operators.skew import running_total_by_range

# Each corpus scan searches for at most this much benchmark text, plus one item, to bound the broadcast size.
BLOCK_BYTES = 32 << 20


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Flag documents whose full text leaks ``benchmark`` items (``item_id``, ``text`` and optionally ``answer``).

    If an item has no answer, its last quarter is used instead. Returns one row per input row,
    including duplicates and null ids: ``doc_id``, ``contaminated``, the sorted ``item_ids``, and the
    maximum ``overlap`` with any of them, or 0 if none match. Texts and items that are null or have no
    terms match nothing. Duplicate items count once, and an item with a null id flags documents but is not listed.
    Texts and items may have any length. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    grouped = _find_leaks(documents, benchmark, options).groupBy(*ROW_KEY)
    matches = grouped.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    flagged = documents.select(F.col("doc_id").cast("long"), *row_key()).join(
        matches, ROW_KEY, "left"
    )
    return flagged.select(
        "doc_id",
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    keyed_rows = documents.select(F.struct("*").alias("row"), *row_key())
    return keyed_rows.join(
        _find_leaks(documents, benchmark, options), ROW_KEY, "left_anti"
    ).select("row.*")


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, options: LeakOptions
) -> DataFrame:
    """Return the ``ROW_KEY``, ``item_id`` and ``overlap`` of each leak."""
    spark = documents.sparkSession
    texts = documents.select(*row_key(), sanitize_text())
    answer = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select("item_id", sanitize_text(), answer).distinct()
    schema = f"row_id bigint, row_hash int, item_id {dict(items.dtypes)['item_id']}, overlap double"

    leak_dfs = [spark.createDataFrame([], schema).limit(0)]
    with StepScratch(spark) as steps:
        with StepScratch(spark) as fit_steps:
            runs = fit_steps.save(latent.build_passage_runs(texts))
            idf, n_passages = latent.compute_idf(runs)
            if not (n_passages and (blocks := _split_into_blocks(items, steps))):
                return leak_dfs[0]
            components = _fit_latent_space(items, runs, n_passages, idf, options.rank)
        for block in blocks:
            index = spark.sparkContext.broadcast(
                ItemIndex(block.toArrow().sort_by("text"), idf, components, options)
            )
            leak_dfs.append(
                keep(map_batches(texts, partial(_search_batch, index=index), schema))
            )
            index.destroy()
    return reduce(DataFrame.union, leak_dfs)


def _split_into_blocks(items: DataFrame, steps: StepScratch) -> list[DataFrame]:
    size = F.octet_length(F.concat("text", "answer")) + 1
    items, metrics = steps.save_measured(items, n_bytes=F.sum(size))
    if (metrics["n_bytes"] or 0) <= BLOCK_BYTES:
        return [items] if metrics["n_bytes"] else []
    cumulative = running_total_by_range(
        items.withColumn("benchmark", F.lit(0)), ["benchmark"], items.columns, size
    )
    bucketed = steps.save(
        cumulative.withColumn(
            "block", F.floor((F.col("running_total") - size) / BLOCK_BYTES)
        )
    )
    return [
        bucketed.filter(F.col("block") == block_id)
        for (block_id,) in bucketed.select("block").distinct().collect()
    ]


def _fit_latent_space(
    items: DataFrame, runs: DataFrame, n_passages: int, idf: np.ndarray, rank: int
) -> np.ndarray:
    """Compute the SVD of all passages, capping the corpus's total weight at the benchmark's so it cannot dominate."""
    with StepScratch(items.sparkSession) as steps:
        item_passages, metrics = steps.save_measured(
            latent.extract_passages(items), n=F.count("*")
        )
        corpus = runs.withColumn(
            "weight", F.lit(math.sqrt(min(metrics["n"] / n_passages, 1.0)))
        )
        return latent.right_singular_vectors(
            item_passages.withColumn("weight", F.lit(1.0)), idf, rank, texts=corpus
        )


def _search_batch(batch: pa.RecordBatch, index: Broadcast) -> pa.RecordBatch:
    leaks = index.value.leaks(batch["text"])
    rows, items = np.array(list(leaks), np.int64).reshape(-1, 2).T
    leak_columns = {
        "item_id": index.value.item_ids.take(items),
        "overlap": np.array(list(leaks.values()), float),
    }
    return pa.record_batch(
        {name: batch[name].take(rows) for name in ROW_KEY} | leak_columns
    )
