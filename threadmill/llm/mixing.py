"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

If a source's target is 1.4 times its size, each document gets one copy, plus a second with
probability 0.4. Independent sampling would miss the target by the square root of the source's size.
Instead, pairs of undecided documents randomly exchange probability mass, preserving their expected word
counts, until one is selected or rejected. The other moves up a reduction tree, so each source ends
with one undecided document and misses its target by less than that document's word count.

Only DataFrame functions are used, and all randomness comes from hashes, so reruns and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.frames import StepScratch, keep
from threadmill.llm.texts import WORD_PATTERN
from threadmill.operators.skew import lookup, running_total_by_range

FAN_IN = 64


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    sources = sources.withColumns({"group": _source_group_key(), "corpus": F.lit(0)})
    ranked = running_total_by_range(sources, ["corpus"], ["group"], F.lit(1))
    weight_idx = ((F.col("running_total") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), weight_idx).alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix.

    A budget of ``total_share`` times the corpus word count is allocated by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_epochs`` times its source's word count; the excess is redistributed by weight.
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (word count), ``source_size``, the
    source's ``target``, ``copies`` and ``taken`` (size times copies).

    Null is treated as a regular source, and a source without a weight gets no copies. Null or empty text
    has size 0 and no copies. Rows with the same id, source and text are all counted and get the same number
    of copies. Null ids are allowed, and ties are broken by a hash of those three columns and ``seed``. Very
    long texts are never truncated, and empty input produces an empty result.
    """
    return _build_mix_plan(documents, weights, total_share, max_epochs, seed).drop(
        "group", "lot"
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated according to ``plan_mix``.

    Adds a ``copy`` column that numbers each row's copies from 1, replacing any existing column of that name.
    """
    plan = _build_mix_plan(documents, weights, total_share, max_epochs, seed)
    copy_counts = keep(
        plan.filter("copies > 0")
        .groupBy("group", "lot")
        .agg(F.max("copies").alias("copies"))
    )
    keyed_docs = documents.drop("copy").select(
        F.struct("*").alias("row"), _source_group_key().alias("group"), _lot(seed)
    )
    copy_number = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(
        "copy"
    )
    return (
        keyed_docs.join(copy_counts, ["group", "lot"])
        .select("row", copy_number)
        .select("row.*", "copy")
    )


def _source_group_key() -> Column:
    """Return a non-null grouping key for the source that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _lot(seed: int) -> Column:
    return F.xxhash64(
        F.lit(seed),
        F.col("doc_id").cast("long"),
        _source_group_key(),
        F.col("text").cast("string"),
    ).alias("lot")


def _build_mix_plan(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    id_cols = [
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        _source_group_key().alias("group"),
    ]
    doc_sizes = keep(documents.select(*id_cols, _lot(seed), word_count.alias("size")))
    weights = weights.groupBy(_source_group_key().alias("group")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    sources = sources.join(weights, "group", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )

    with StepScratch(documents.sparkSession) as steps:
        sources, corpus_stats = steps.save_measured(
            sources, words=F.sum("source_size"), most_rows=F.max("n_rows")
        )
        targets = keep(
            _allocate_budget(
                sources, total_share * (corpus_stats["words"] or 0), max_epochs
            )
        )
        sampling_rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        doc_rates = lookup(doc_sizes, targets, ["group"], spread_by=["lot"]).withColumn(
            "rate", sampling_rate
        )
        rounded_up = keep(
            _round_fractional_copies(doc_rates, corpus_stats["most_rows"] or 0, steps)
        )

    joined = doc_rates.join(
        rounded_up.withColumn("extra", F.lit(1)), ["group", "lot"], "left"
    )
    copies = F.floor("rate") + F.coalesce("extra", F.lit(0))
    plan = joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "group",
        "lot",
    )
    return plan.withColumn("taken", F.col("size") * F.col("copies"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Set targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        totals = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        )
        capped_words, uncapped_weight = totals.first()
        updated = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if updated <= words_per_weight or math.isclose(
            updated, words_per_weight, rel_tol=1e-14
        ):
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            ).drop("weight")
        words_per_weight = updated


def _round_fractional_copies(
    doc_rates: DataFrame, most_rows: int, steps: StepScratch
) -> DataFrame:
    """Return the ``group`` and ``lot`` (document hash) of each document whose copy count is rounded up.

    Each source's documents are hash-partitioned into leaves of about ``FAN_IN``, and each higher level merges
    ``FAN_IN`` nodes, so even the largest source is distributed evenly across the cluster.
    """
    leaf = F.pmod("lot", F.ceil(F.col("n_rows") / FAN_IN))
    undecided = (
        doc_rates.filter(F.col("rate") % 1 > 0)
        .groupBy("group", leaf.alias("node"), "lot", "rate")
        .agg(F.sum("size").cast("double").alias("size"))
        .select(
            "group",
            "node",
            F.struct(
                "size", "lot", (F.col("rate") % 1 * F.col("size")).alias("mass")
            ).alias("open"),
        )
    )
    selected_by_level, n_nodes = [], most_rows
    while not selected_by_level or n_nodes > 1:
        # Pair the longest documents first, which tends to leave a short one undecided.
        nodes = undecided.groupBy("group", "node").agg(
            F.sort_array(F.collect_list("open"), asc=False).alias("met")
        )
        rounded = steps.save(
            nodes.select(
                "group", "node", _round_tree_node(F.col("met")).alias("outcome")
            )
        )
        selected_by_level.append(
            rounded.select("group", F.explode("outcome.won").alias("lot"))
        )
        undecided = rounded.select(
            "group", F.expr(f"node div {FAN_IN}").alias("node"), "outcome.open"
        )
        n_nodes = math.ceil(n_nodes / FAN_IN)

    last = F.col("open")
    selected = undecided.filter(
        _hash_to_uniform(last.lot) * last.size < last.mass
    ).select("group", last.lot.alias("lot"))
    for level_df in selected_by_level:
        selected = selected.union(level_df)
    return selected


def _round_tree_node(node_docs: Column) -> Column:
    """Round a node's documents pairwise, returning the selected hashes (``won``) and undecided document (``open``)."""
    initial_state = F.struct(
        node_docs[0].alias("open"), F.array().cast("array<bigint>").alias("won")
    )
    return F.aggregate(
        F.slice(node_docs, 2, F.size(node_docs)), initial_state, _round_pair
    )


def _round_pair(state: Column, other: Column) -> Column:
    """Randomly assign the combined mass to one document, capped at its size, preserving both expected values."""
    current = state.open
    total_mass = current.mass + other.mass
    max_mass = F.least(current.size, total_mass)
    min_mass = F.greatest(total_mass - other.size, F.lit(0.0))

    def transfer_mass(dest: Column, src: Column) -> Column:
        dest_selected = F.struct(
            src.withField("mass", total_mass - dest.size).alias("open"),
            F.array_append(state.won, dest.lot).alias("won"),
        )
        src_rejected = F.struct(
            dest.withField("mass", total_mass).alias("open"), state.won.alias("won")
        )
        return F.when(total_mass >= dest.size, dest_selected).otherwise(src_rejected)

    pick_current = (
        _hash_to_uniform(current.lot, other.lot) * (max_mass - min_mass)
        < current.mass - min_mass
    )
    return F.when(pick_current, transfer_mass(current, other)).otherwise(
        transfer_mass(other, current)
    )


def _hash_to_uniform(*doc_hashes: Column) -> Column:
    """Map document hashes to a deterministic uniform value in [0, 1). No pair recurs, so no draw is reused."""
    return F.shiftrightunsigned(F.xxhash64(*doc_hashes), 11) / float(1 << 53)
