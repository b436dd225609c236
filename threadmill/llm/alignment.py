"""Align the output of two tokenizers and learn a mapping between their token ids from the corpus.

A text is split into *groups* at the byte offsets where both an A token and a B token end. Each A token
is *linked* to every B token in its group. Texts are encoded once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    group_indices,
    ranges,
    is_run_start,
    sum_by_group,
)
from threadmill.llm.frames import (
    BATCH_BYTES,
    StepScratch,
    select_id_and_text,
    keep,
    map_batches,
)
from threadmill.llm.texts import binary_column, to_buffer, split_batches_by_bytes
from threadmill.llm.token_spans import Aligner, TokenizerPair, Tokens
from threadmill.operators.skew import lookup

# Broadcast the counts of at most this many pairs, by highest document frequency. The rest are joined.
BROADCAST_PAIRS = 1_000_000

# Bit widths for packing a pair of token ids and the text's index within its batch into one integer.
_ID_BITS = 20
_TEXT_BITS = 23

_GROUPS_TYPE = (
    "array<struct<start: bigint, end: bigint, a_ids: array<int>, b_ids: array<int>>>"
)
_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@dataclass(frozen=True)
class TokenAlignment:
    """A corpus encoded by two tokenizers. Results have one row per input row, including duplicates and null ids."""

    rows: DataFrame
    tokenizers: TokenizerPair

    @classmethod
    def of(cls, documents: DataFrame, tokenizers: TokenizerPair) -> TokenAlignment:
        """Encode each full text with a leading space and no special tokens; their strings are treated as plain text.

        A text has no tokens if it is null or empty, or if either tokenizer does not round-trip its
        bytes exactly. Texts may have any length. Each duplicate row counts as a separate document.
        """
        if max(len(tokenizers.a_bytes), len(tokenizers.b_bytes)) > 1 << _ID_BITS:
            raise ValueError(f"a tokenizer has more than {1 << _ID_BITS} ids")
        encode = partial(
            _encode_batches,
            tokenizers=documents.sparkSession.sparkContext.broadcast(tokenizers),
        )
        encoded = select_id_and_text(documents).mapInArrow(
            encode, "doc_id bigint, a binary, b binary"
        )
        # Materialize the generated row ids so that they stay stable if a task is rerun.
        return cls(
            keep(encoded.withColumn("row", F.monotonically_increasing_id())), tokenizers
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id`` and ``groups``: token ids and byte offsets into the space-prefixed text for each group."""
        expand = partial(
            _expand_groups, a_sizes=pc.binary_length(self.tokenizers.a_bytes).to_numpy()
        )
        return map_batches(
            self.rows, expand, f"doc_id bigint, groups {_GROUPS_TYPE}", sized_by="a"
        )

    @cached_property
    def link_counts(self) -> DataFrame:
        """The ``n_documents`` linking each ``a_id`` and ``b_id``; ``is_best`` marks the maximum per ``a_id``."""
        with StepScratch(self.rows.sparkSession) as steps:
            partial_counts = map_batches(
                self.rows, _count_pairs, "pair bigint, n bigint", sized_by="a"
            )
            pair_totals = partial_counts.groupBy("pair").agg(
                F.sum("n").alias("n_documents")
            )
            id_exprs = (
                f"int(pair >> {_ID_BITS}) AS a_id",
                f"int(pair % {1 << _ID_BITS}) AS b_id",
            )
            counts = steps.save(pair_totals.selectExpr(*id_exprs, "n_documents"))
            max_counts = steps.save(
                counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
            )
            joined = lookup(counts, max_counts, ["a_id"], "inner", spread_by=["b_id"])
            return keep(
                joined.selectExpr(
                    "a_id", "b_id", "n_documents", "n_documents = highest AS is_best"
                )
            )

    def link_statistics(self, *extra_columns: Column) -> DataFrame:
        """Return ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and link frequency metrics.

        ``n_best`` counts the links whose pair is best, including ties, and ``count_sum`` sums the document
        frequency of each link's pair. ``extra_columns`` may reference ``notation``, the groups formatted as
        ``a1,a2|b1;a3|b2,b3``. It is empty for a text with no tokens, and is dropped by default due to its size.
        """
        pair_expr = f"bigint(a_id) << {_ID_BITS} | b_id AS pair"
        counts = self.link_counts.selectExpr(
            pair_expr, "n_documents", "bigint(is_best) AS is_best"
        )
        cutoff = _min_broadcast_count(counts)
        common = self.rows.sparkSession.sparkContext.broadcast(
            counts.where(F.col("n_documents") >= cutoff).toArrow()
        )
        schema = ", ".join(
            f"{name} bigint" for name in ["row", "doc_id", *_COUNT_COLUMNS]
        )
        schema += ", rare array<struct<pair: bigint, n: bigint>>, notation string"
        scored = self.rows.mapInArrow(partial(_score_batches, common=common), schema)
        scored = keep(scored.select("*", *extra_columns).drop("notation"))
        if cutoff > 1:
            scored = _with_rare_links(
                scored, counts.where(F.col("n_documents") < cutoff)
            )
        return scored.drop("row", "rare")


def _min_broadcast_count(counts: DataFrame) -> float:
    """Return the lowest power-of-two document frequency cutoff that leaves few enough pairs to broadcast."""
    n_pairs, cutoff = 0, math.inf
    for exponent, n in sorted(
        counts.groupBy(F.length(F.bin("n_documents")) - 1).count().collect(),
        reverse=True,
    ):
        n_pairs += n
        if n_pairs > BROADCAST_PAIRS:
            return cutoff
        cutoff = 1 << exponent
    return 1


def _with_rare_links(scored: DataFrame, counts: DataFrame) -> DataFrame:
    matched = lookup(
        scored.select("row", F.inline("rare")),
        counts,
        ["pair"],
        "inner",
        spread_by=["row"],
    )
    rare_sums = matched.groupBy("row").agg(
        F.expr("sum(n * is_best) AS best"), F.expr("sum(n * n_documents) AS summed")
    )
    totals = {
        "n_best": F.expr("n_best + zeroifnull(best)"),
        "count_sum": F.expr("count_sum + zeroifnull(summed)"),
    }
    return (
        scored.drop("rare")
        .join(rare_sums, "row", "left")
        .withColumns(totals)
        .drop("best", "summed")
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizers: Broadcast
) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(tokenizers.value)
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        a, b = aligner.align(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "a": a.column(), "b": b.column()}
        )


def _get_token_columns(batch: pa.RecordBatch) -> tuple[Tokens, Tokens]:
    return Tokens.of_column(batch["a"]), Tokens.of_column(batch["b"])


def _count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


class _Links(NamedTuple):
    """The token id ``pairs`` in each group, their link counts ``n``, and the per-text offsets ``bounds``."""

    pairs: np.ndarray
    n: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between(cls, a: Tokens, b: Tokens) -> _Links:
        """Build the links, aggregating ids before pairing because a long run of one character may be a single group."""
        (a_keys, a_counts), (b_keys, b_counts) = (
            _count_by_key(
                group_indices(np.diff(tokens.group_bounds)) << _ID_BITS | tokens.ids
            )
            for tokens in (a, b)
        )
        groups = a_keys >> _ID_BITS
        id_mask = (1 << _ID_BITS) - 1
        b_sizes = np.bincount(b_keys >> _ID_BITS)
        fanout = b_sizes[groups]
        b_indices = ranges(sizes_to_bounds(b_sizes)[groups], fanout)
        pairs = (
            np.repeat((a_keys & id_mask) << _ID_BITS, fanout)
            | b_keys[b_indices] & id_mask
        )
        text_bounds = np.searchsorted(groups, np.searchsorted(a.group_bounds, a.bounds))
        return cls(
            pairs,
            np.repeat(a_counts, fanout) * b_counts[b_indices],
            sizes_to_bounds(fanout)[text_bounds],
        )


def _count_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    links = _Links.between(*_get_token_columns(batch))
    pair_text_keys, _ = _count_by_key(
        links.pairs << _TEXT_BITS | group_indices(np.diff(links.bounds))
    )
    return pa.record_batch(
        list(_count_by_key(pair_text_keys >> _TEXT_BITS)), ["pair", "n"]
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute link statistics from the broadcast pairs, and emit unmatched links in the ``rare`` column."""
    pair_index = pd.Index(common.value["pair"].to_numpy())
    is_best, n_documents = (
        np.append(common.value[name].to_numpy(), 0)
        for name in ("is_best", "n_documents")
    )
    for batch in split_batches_by_bytes(batches, "a", BATCH_BYTES):
        a, b = _get_token_columns(batch)
        pairs, n, bounds = _Links.between(a, b)
        indices = pair_index.get_indexer(pairs)
        sizes = [
            np.diff(a.bounds),
            np.diff(b.bounds),
            np.diff(np.searchsorted(a.group_bounds, a.bounds)),
        ]
        totals = [
            sum_by_group(values, bounds)
            for values in (n, n * is_best[indices], n * n_documents[indices])
        ]
        rare = np.flatnonzero(indices < 0)
        rare_links = to_list_array(
            np.searchsorted(rare, bounds),
            pa.StructArray.from_arrays([pairs[rare], n[rare]], ["pair", "n"]),
        )
        columns = [
            batch["row"],
            batch["doc_id"],
            *sizes,
            *totals,
            rare_links,
            _format_alignment(a, b),
        ]
        yield pa.record_batch(
            columns, ["row", "doc_id", *_COUNT_COLUMNS, "rare", "notation"]
        )


def _format_alignment(a: Tokens, b: Tokens) -> pa.Array:
    """Format each token as its id plus a delimiter, listing each group's A tokens before its B tokens."""
    a_bounds = a.group_bounds
    b_bounds = b.group_bounds
    packed = np.empty(len(a.codes) + len(b.codes), np.int32)
    packed[ranges(a_bounds[:-1] + b_bounds[:-1], np.diff(a_bounds))] = 3 * a.ids + (
        a.codes & 1
    )
    packed[ranges(a_bounds[1:] + b_bounds[:-1], np.diff(b_bounds))] = 3 * b.ids + 2 * (
        b.codes & 1
    )
    is_used = np.bincount(packed) > 0
    ids, delimiters = np.divmod(np.flatnonzero(is_used), 3)
    formatted = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()), pa.array(list(",|;")).take(delimiters), ""
    )
    data, token_bounds = to_buffer(formatted.take((np.cumsum(is_used) - 1)[packed]))
    return pc.ascii_rtrim(
        binary_column(data, token_bounds[a.bounds + b.bounds]).view(pa.string()), ";"
    )


def _expand_groups(batch: pa.RecordBatch, a_sizes: np.ndarray) -> pa.RecordBatch:
    a, b = _get_token_columns(batch)
    offsets = sizes_to_bounds(a_sizes[a.ids])
    bounds = np.searchsorted(a.group_bounds, a.bounds)
    splits = offsets[a.group_bounds]
    text_starts = np.repeat(offsets[a.bounds[:-1]], np.diff(bounds))
    fields = [
        splits[:-1] - text_starts,
        splits[1:] - text_starts,
        to_list_array(a.group_bounds, a.ids),
        to_list_array(b.group_bounds, b.ids),
    ]
    groups = pa.StructArray.from_arrays(fields, ["start", "end", "a_ids", "b_ids"])
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "groups": to_list_array(bounds, groups)}
    )
