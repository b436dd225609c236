"""Near-duplicate detection by MinHash with tensored banding (Andoni and Indyk, 2006).

Shingle sets that share a bucket key in any hash table are candidates, and every edge is verified on the full sets.
Candidate pairs are never materialized. Candidates are grouped into *tiles* of bounded size, where a task
compares them and returns only the spanning edges needed to connect them.

1. Identical sets are deduplicated to one node, so exact duplicates add no further cost.
2. Each candidate is assigned to one tile, that of the minimum node in any of its buckets. This connects almost
   everything in linear time, even in a huge group of near-duplicates. Most buckets have the same minimum
   node as both of their half-bands, so only the keys of the remaining buckets are shuffled.
3. A bucket that spans multiple tiles and multiple components is unresolved. Its members outside the largest
   component are compared with all others, tile by tile, so no bucket is capped and no edge is lost.
4. Two lossless filters keep that step small. Prefix filtering regroups a skewed group, such as the pages of one
   template, by its members' rarest shingles. Bitmap filtering compares small bitmaps first, so that a text is
   shuffled only to the tiles in which it may still have a match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.arrays import group_indices, matrix_to_list_array
from threadmill.llm.frames import StepScratch, select_id_and_text, keep, map_batches
from threadmill.llm.minhash import ShingleSets, SimilarityConfig, find_spanning_edges
from threadmill.llm.texts import Texts
from threadmill.operators.components import connected_components
from threadmill.operators.keys import union_all
from threadmill.operators.skew import lookup

# A tile holds one or two partitions of about this weight. A node's weight is its shingle count plus a constant,
# which bounds both the shingles and the nodes per partition.
PART_WEIGHT = 250_000
_NODE_WEIGHT = 200

_SET_KEY_COLUMNS = ["sum", "mixed_sum"]
_BITMAP_COLUMNS = [f"bits_{index}" for index in range(16)]


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components, using edges that meet the similarity threshold.

    Returns one row per input row: ``doc_id``, ``n_shingles``, the minimum id of its group as
    ``component_id``, and ``kept``, true for that id. A text that is null or has no words has no
    shingles and matches nothing. Rows with the same id belong to the same group, which includes the matches
    of all their texts. A row with a null id is not grouped: its ``component_id`` is null and it is kept.
    Long texts are compared without truncation, and empty input returns no rows.
    """
    texts = select_id_and_text(documents).toDF("node", "text")
    schema = "node bigint, n_shingles bigint, sum bigint, mixed_sum bigint, halves array<bigint>"
    with StepScratch(documents.sparkSession) as steps:
        sketches = steps.save(
            map_batches(texts, partial(_sketch_batch, similarity=similarity), schema)
        )
        components = _find_components(
            sketches.filter("node IS NOT NULL AND n_shingles > 0"),
            texts,
            similarity,
            steps,
        )
        grouped = keep(
            sketches.select("node", "n_shingles").join(components, "node", "left")
        )
    component = F.coalesce("component", "node")
    is_kept = component.eqNullSafe(F.col("node")).alias("kept")
    return grouped.select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        is_kept,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the minimum id in each near-duplicate group, unchanged.

    Ties between rows with that id are broken by text hash. Rows with a null id are kept, one per distinct text.
    """
    duplicate_ids = (
        near_duplicate_groups(documents, similarity)
        .filter("NOT kept")
        .select(F.col("doc_id").alias("key"))
    )
    text_hash = F.xxhash64(F.col("text").cast("string"))
    dedup_key = F.coalesce(F.col("doc_id").cast("long"), text_hash)
    rows = documents.select(
        F.struct("*").alias("row"), dedup_key.alias("key"), text_hash.alias("lot")
    )
    ranked = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy("lot"))
    )
    return (
        ranked.filter("number = 1")
        .join(duplicate_ids, "key", "left_anti")
        .select("row.*")
    )


def _find_components(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    steps: StepScratch,
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge."""
    weight = (F.max("n_shingles") + _NODE_WEIGHT).alias("weight")
    agg_exprs = [
        F.min("node").alias("node"),
        weight,
        F.first("halves").alias("halves"),
        F.count("*").alias("copies"),
    ]
    sets = steps.save(
        sketches.groupBy(*_SET_KEY_COLUMNS)
        .agg(*agg_exprs)
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    canonical = sets.filter("copies > 1").select(
        *_SET_KEY_COLUMNS, F.col("node").alias("target")
    )
    duplicates = lookup(
        sketches.select(*_SET_KEY_COLUMNS, "node"),
        canonical,
        _SET_KEY_COLUMNS,
        "inner",
        spread_by=["node"],
    )
    duplicate_edges = duplicates.select(F.col("node").alias("source"), "target")

    shared_bands = steps.save(_find_shared_half_bands(sets, steps))
    home_tiles = steps.save(_assign_home_tiles(shared_bands, steps))
    initial_rows = steps.save(_build_initial_tile_rows(home_tiles, texts))
    texts = initial_rows.filter("is_home").select("node", "text")
    tile_rows = initial_rows.selectExpr(
        "tile", "text", "node AS component", "CAST(NULL AS bigint) AS half"
    )
    edges = _find_edges_in_tiles(tile_rows, similarity)
    components = steps.save(
        connected_components(edges.union(duplicate_edges), steps).select(
            "node", "component"
        )
    )

    unresolved, metrics = steps.save_measured(
        _find_unresolved_members(shared_bands, home_tiles, components, steps),
        n=F.count("*"),
    )
    if not metrics["n"]:
        return components
    tile_rows = _replicate_to_tiles(
        _split_skewed_groups(
            _assign_partitions(unresolved, steps), texts, similarity, steps
        )
    )
    tile_rows = _promising(
        tile_rows,
        texts.join(unresolved.select("node").distinct(), "node"),
        similarity,
        steps,
    )
    edges, metrics = steps.save_measured(
        _verify(tile_rows, texts, similarity), n=F.count("*")
    )
    if not metrics["n"]:
        return components
    merged = steps.save(connected_components(edges, steps).select("node", "component"))
    remapped = lookup(
        components, merged.toDF("component", "final"), ["component"], spread_by=["node"]
    )
    return (
        remapped.selectExpr("node", "coalesce(final, component) AS component")
        .union(merged)
        .distinct()
    )


def _find_shared_half_bands(sets: DataFrame, steps: StepScratch) -> DataFrame:
    """Return each set's shared half-bands as ``halves``: structs of ``half`` and its minimum node, ``leader``.

    A half-band unique to one set cannot be part of a shared bucket key, so keys are built only from shared ones.
    """
    half_bands = sets.select("set_no", "node", F.explode("halves").alias("half"))
    band_stats = half_bands.groupBy("half").agg(
        F.count("*").alias("n"), F.min("node").alias("leader")
    )
    band_leaders = steps.save(band_stats.filter("n > 1").drop("n"))
    shared_bands = lookup(
        half_bands.drop("node"), band_leaders, ["half"], "inner", spread_by=["set_no"]
    )
    return _collect_half_bands_by_set(shared_bands, "leader").join(
        sets.select("set_no", "node", "weight"), "set_no"
    )


def _collect_half_bands_by_set(
    band_members: DataFrame, attribute_col: str
) -> DataFrame:
    """Collect each ``half`` and its ``attribute_col`` into sorted ``halves``, keeping sets with the two a key needs."""
    half_bands = F.sort_array(F.collect_list(F.struct("half", attribute_col))).alias(
        "halves"
    )
    return (
        band_members.groupBy(*band_members.drop("half", attribute_col).columns)
        .agg(half_bands)
        .filter(F.size("halves") > 1)
    )


def _explode_leading_half_bands(sets: DataFrame) -> DataFrame:
    """Explode all but the last element of ``halves`` into ``one``, with its index as ``place``."""
    exploded = sets.repartition("node").select(
        "*", F.posexplode("halves").alias("place", "one")
    )
    return exploded.filter("place + 1 < size(halves)")


def _keys(leading_bands: DataFrame) -> DataFrame:
    """Pair each leading half-band with every later one (``other``) and hash the pair into a ``bucket`` key."""
    pairs = leading_bands.withColumn(
        "other", F.explode(F.slice("halves", F.col("place") + 2, F.size("halves")))
    )
    return pairs.withColumn("bucket", F.xxhash64("one.half", "other.half"))


def _find_bucket_hubs(shared_bands: DataFrame, steps: StepScratch) -> DataFrame:
    """Pair each ``node`` with the minimum node (``hub``) of each of its buckets, excluding itself.

    A node that is the leader of both half-bands of a bucket is its hub, so only the other buckets need aggregating.
    """
    leader_expr = "IF(one.leader = other.leader, one.leader, NULL) AS leader"
    keys = _keys(_explode_leading_half_bands(shared_bands)).selectExpr(
        "node", "bucket", leader_expr
    )
    leaderless = steps.save(keys.filter("leader IS NULL").select("node", "bucket"))
    buckets = leaderless.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = lookup(
        leaderless,
        steps.save(buckets.filter("hub < last").drop("last")),
        ["bucket"],
        "inner",
        spread_by=["node"],
    )
    return (
        hubs.select("node", "hub")
        .union(keys.select("node", "leader"))
        .filter("hub < node")
    )


def _partition_count(weight: Column | str) -> Column:
    return F.ceil(F.sum(weight) / PART_WEIGHT)


def _assign_home_tiles(shared_bands: DataFrame, steps: StepScratch) -> DataFrame:
    """Assign each ``node`` that shares a bucket to its minimum ``hub`` and to one ``tile`` of that hub."""
    hubs = _find_bucket_hubs(shared_bands, steps).select(
        F.explode(F.array("node", "hub")).alias("node"), "hub"
    )
    by_node = union_all([hubs, shared_bands.select("node", "weight")]).groupBy("node")
    node_stats = by_node.agg(F.min("hub").alias("hub"), F.max("weight").alias("weight"))
    members = steps.save(node_stats.filter("hub IS NOT NULL"))
    part_counts = steps.save(
        members.groupBy("hub")
        .agg(_partition_count("weight").alias("n_parts"))
        .filter("n_parts > 1")
    )
    assigned = lookup(members, part_counts, ["hub"], spread_by=["node"]).fillna(
        {"n_parts": 1}
    )
    return assigned.select(
        "node",
        "hub",
        F.xxhash64("hub", F.pmod(F.xxhash64("node"), F.col("n_parts"))).alias("tile"),
    )


def _build_initial_tile_rows(home_tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Emit each distinct ``text`` of a ``node`` for its own ``tile`` (``is_home``) and every tile it is the hub of."""
    tile_rows = home_tiles.selectExpr("node", "tile", "true AS is_home").union(
        home_tiles.selectExpr("hub", "tile", "false")
    )
    tile_rows = tile_rows.groupBy("node", "tile").agg(F.max("is_home").alias("is_home"))
    # Deduplicate with a window partitioned by node: unlike distinct(), it shares its shuffle with the joins.
    prev_text = F.lag("text").over(Window.partitionBy("node").orderBy("text"))
    candidates = texts.join(home_tiles, "node", "left_semi").withColumn(
        "is_repeat", F.col("text").eqNullSafe(prev_text)
    )
    return candidates.filter("NOT is_repeat").drop("is_repeat").join(tile_rows, "node")


def _find_unresolved_half_bands(band_members: DataFrame) -> DataFrame:
    """Return each ``half`` whose members span multiple tiles and multiple components.

    ``is_dominated`` is true if one component's members need several partitions and all the others fit in one.
    """
    tile_bounds = [F.min("tile").alias("first_tile"), F.max("tile").alias("last_tile")]
    component_stats = band_members.groupBy("half", "component").agg(
        F.sum("weight").alias("weight"), *tile_bounds
    )
    is_unresolved = (F.min("first_tile") < F.max("last_tile")) & (F.count("*") > 1)
    is_dominated = (F.max("weight") > PART_WEIGHT) & (
        F.sum("weight") - F.max("weight") <= PART_WEIGHT
    )
    flagged = component_stats.groupBy("half").agg(
        is_unresolved.alias("is_open"), is_dominated.alias("is_dominated")
    )
    return flagged.filter("is_open").drop("is_open")


def _find_unresolved_members(
    shared_bands: DataFrame,
    home_tiles: DataFrame,
    components: DataFrame,
    steps: StepScratch,
) -> DataFrame:
    """Return a superset of unresolved bucket members with their ``component``, in one ``group`` per leading ``half``.

    A tile or component that covers a half-band covers all its buckets, so keys are built only from unresolved half-bands.
    A dominated half-band needs no keys: each of its many members goes to a single tile, which is cheaper than building them.
    """
    node_state = (
        home_tiles.join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .drop("hub")
    )
    members = (
        steps.save(shared_bands.join(node_state, "node"))
        .withColumn("half", F.explode("halves.half"))
        .drop("halves")
    )
    members = lookup(
        members,
        steps.save(_find_unresolved_half_bands(members)),
        ["half"],
        "inner",
        spread_by=["node"],
    )
    leading_bands = _explode_leading_half_bands(
        steps.save(_collect_half_bands_by_set(members, "is_dominated"))
    )
    member_cols = ["one.half", "node", "component", "weight"]
    keys = steps.save(
        _keys(leading_bands.filter("NOT one.is_dominated")).select(
            *member_cols, "tile", "bucket"
        )
    )
    is_unresolved = (F.min("tile") < F.max("tile")) & (
        F.min("component") < F.max("component")
    )
    buckets = steps.save(
        keys.groupBy("bucket")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
        .select("bucket")
    )
    bucket_members = lookup(keys, buckets, ["bucket"], "inner", spread_by=["node"])
    unresolved = union_all(
        [bucket_members, leading_bands.filter("one.is_dominated").select(*member_cols)]
    )
    deduplicated = unresolved.groupBy("half", "node", "component").agg(
        F.max("weight").alias("weight")
    )
    return deduplicated.withColumn("group", F.col("half"))


def _assign_partitions(members: DataFrame, steps: StepScratch) -> DataFrame:
    """Hash-partition the nodes of each ``group``, with ``n_partners`` as the number of partitions to compare against.

    Nodes outside the largest component by weight fill the first partitions and are compared against all partitions.
    Nodes inside it are compared only against those first partitions.
    """
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "component")).component.alias("heaviest"),
        F.ceil((F.sum("weight") - F.max("weight")) / PART_WEIGHT).alias("n_minor"),
        F.ceil(F.max("weight") / PART_WEIGHT).alias("n_major"),
    )
    with_stats = lookup(
        members,
        steps.save(group_stats.filter("n_minor > 0")),
        ["group"],
        "inner",
        spread_by=["node"],
    )
    is_minor = F.col("component") != F.col("heaviest")
    node_hash = F.xxhash64("node")
    n_minor = F.col("n_minor")
    n_parts = n_minor + F.col("n_major")
    return with_stats.select(
        *("group", "half", "node", "component", "weight"),
        F.when(is_minor, F.pmod(node_hash, n_minor))
        .otherwise(n_minor + F.pmod(node_hash, F.col("n_major")))
        .alias("part"),
        F.when(is_minor, n_parts).otherwise(n_minor).alias("n_partners"),
        is_minor.alias("is_minor"),
        (n_minor > 1).alias("is_crowded"),
    )


def _split_skewed_groups(
    partitioned: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    steps: StepScratch,
) -> DataFrame:
    """Regroup the members of each skewed group by their rare shingles, where that reduces comparisons.

    A node that shares no rare shingle with another component is always removed from its skewed groups.
    """
    skewed_rows = partitioned.filter("is_crowded")
    agg_exprs = [F.min("component").alias("component"), F.max("weight").alias("weight")]
    skewed_nodes, metrics = steps.save_measured(
        skewed_rows.groupBy("node").agg(*agg_exprs, F.sum("n_partners").alias("cost")),
        n=F.count("*"),
    )
    if not metrics["n"]:
        return partitioned
    by_shingle = steps.save(
        _assign_partitions(
            _group_by_rare_shingles(skewed_nodes, texts, similarity, steps), steps
        )
    )
    costs = (
        by_shingle.groupBy("node")
        .agg(F.sum("n_partners").alias("new_cost"))
        .join(skewed_nodes, "node")
    )
    candidates = steps.save(
        skewed_rows.join(
            costs.selectExpr("node", "double(weight) * (cost - new_cost) AS gain"),
            "node",
        )
    )
    unsplit_groups = (
        candidates.groupBy("group")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain < 0")
        .select("group")
    )
    unchanged = lookup(
        candidates.drop("gain"),
        unsplit_groups,
        ["group"],
        "inner",
        spread_by=["node"],
        bounded_by=candidates,
    )
    regrouped = lookup(
        candidates,
        unsplit_groups,
        ["group"],
        "left_anti",
        spread_by=["node"],
        bounded_by=candidates,
    )
    regrouped = by_shingle.join(regrouped.select("node").distinct(), "node")
    return steps.save(
        union_all([partitioned.filter("NOT is_crowded"), unchanged, regrouped])
    )


def _group_by_rare_shingles(
    skewed_nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    steps: StepScratch,
) -> DataFrame:
    """Group nodes by prefix filtering, so any two that match share a group (Chaudhuri, Ganti and Kaushik, 2006).

    A set's most frequent shingles alone cannot reach the overlap that a match requires, so the set is
    assigned to the groups of its rarest shingles. Shingles that always co-occur form a single group.
    """
    versions = texts.join(skewed_nodes, "node", "left_semi").withColumn(
        "version", F.xxhash64("text")
    )
    schema = "node bigint, version bigint, size bigint, shingle bigint"
    with StepScratch(skewed_nodes.sparkSession) as local_steps:
        shingles = local_steps.save(
            map_batches(
                versions, partial(_explode_shingles, similarity=similarity), schema
            )
        )
        agg_exprs = [
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("node", "version")).alias("group"),
        ]
        counts = local_steps.save(
            shingles.groupBy("shingle").agg(*agg_exprs).filter("n > 1")
        )
        by_set = lookup(
            shingles, counts, ["shingle"], "inner", spread_by=["node"]
        ).groupBy("node", "version", "size")
        ranked = by_set.agg(
            F.sort_array(F.collect_list(F.struct("n", "group"))).group.alias("shared")
        )
        prefix_length = f"greatest(size(shared) - int(({similarity.percent} * size + 99) div 100) + 1, 0)"
        prefix_groups = ranked.selectExpr(
            "node",
            f"explode(array_distinct(slice(shared, 1, {prefix_length}))) AS group",
        )
        return steps.save(
            prefix_groups.join(skewed_nodes, "node").withColumn(
                "half", F.lit(None).cast("long")
            )
        )


def _replicate_to_tiles(partitioned: DataFrame) -> DataFrame:
    """Replicate each node to every ``tile`` that pairs its partition with another it must be compared against."""
    paired = partitioned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
    )
    tile = F.xxhash64(
        "group", F.least("part", "partner"), F.greatest("part", "partner")
    )
    return paired.filter("part != partner").select(
        "node", "component", "half", "is_minor", tile.alias("tile")
    )


def _promising(
    tile_rows: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    steps: StepScratch,
) -> DataFrame:
    """Keep the rows that pass the bitmap filter against a node of another component in the same tile.

    Each bit that differs between two bitmaps implies a shingle that only one of the sets has (Sandes et al., 2020).
    Nodes in a group's largest component by weight are joined only with those outside it, never with each other.
    """
    schema = ", ".join(f"{name} bigint" for name in ["node", "size", *_BITMAP_COLUMNS])
    bitmaps = steps.save(
        map_batches(texts, partial(_compute_bitmaps, similarity=similarity), schema)
    )
    left = tile_rows.join(bitmaps, "node")
    right = left.toDF(*(f"other_{name}" for name in left.columns))
    right = right.selectExpr(
        "*",
        "explode(IF(other_is_minor, array(true, false), array(true))) AS meets_minor",
    )
    left, right = left.repartition("tile", "is_minor"), right.repartition(
        "other_tile", "meets_minor"
    )
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _BITMAP_COLUMNS
    )
    min_difference = f"greatest({hamming_distance}, abs(size - other_size))"
    percent = similarity.percent
    bitmap_filter = (
        f"{100 + percent} * {min_difference} <= {100 - percent} * (size + other_size)"
    )
    join_condition = (
        "tile = other_tile AND is_minor = meets_minor AND component != other_component"
    )
    candidates = left.join(
        right, F.expr(f"{join_condition} AND {bitmap_filter}"), "left_semi"
    )
    return steps.save(candidates.select(*tile_rows.columns).distinct())


def _verify(
    tile_rows: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full texts within each tile and return edges (``source``, ``target``) between matching components."""
    return _find_edges_in_tiles(tile_rows.join(texts, "node"), similarity)


def _find_edges_in_tiles(
    tile_rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges as ``_verify`` does, for rows that already have a ``text`` column."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = ShingleSets(Texts(tile["text"]), similarity.shingle_words)
        components = tile["component"].to_numpy()
        edges = np.array(
            find_spanning_edges(sets, components, similarity, tile["half"][0].as_py()),
            np.int64,
        ).reshape(-1, 2)
        return pa.table(
            {"source": components[edges[:, 0]], "target": components[edges[:, 1]]}
        )

    return tile_rows.groupBy("half", "tile").applyInArrow(
        find_tile_edges, "source bigint, target bigint"
    )


def _sketch_batch(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    sets = ShingleSets(Texts(batch["text"]), similarity.shingle_words)
    columns = {
        "node": batch["node"],
        "n_shingles": sets.sizes,
        **dict(zip(_SET_KEY_COLUMNS, sets.fingerprints().T)),
    }
    return pa.record_batch(
        columns | {"halves": matrix_to_list_array(sets.halves(similarity))}
    )


def _compute_bitmaps(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    sets = ShingleSets(Texts(batch["text"]), similarity.shingle_words)
    return pa.record_batch(
        [batch["node"], sets.sizes, *sets.bitmaps(len(_BITMAP_COLUMNS)).T],
        ["node", "size", *_BITMAP_COLUMNS],
    )


def _explode_shingles(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    sets = ShingleSets(Texts(batch["text"]), similarity.shingle_words)
    with_sizes = batch.select(["node", "version"]).append_column(
        "size", pa.array(sets.sizes)
    )
    return with_sizes.take(group_indices(sets.sizes)).append_column(
        "shingle", pa.array(sets.hashes.view(np.int64))
    )
