"""Language model scoring with Katz backoff, using sharded tables that scale with the corpus.

Every n-gram of every training text is counted. The model consists of a vocabulary and one table per order,
all hash-partitioned and never collected or broadcast. During scoring, each block of text looks up its own
n-grams and evaluates the backoff recursion token by token.

When fitting and scoring run together, the shuffle that aggregates the counts also returns them to the blocks.
Training texts never back off, so only held-out texts need an additional lookup for backoff weights.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.folders import Folder
from threadmill.llm import shards
from threadmill.llm.arrays import sizes_to_bounds, factorize, ranges, sum_by_group
from threadmill.llm.backoff import (
    END,
    FIRST_WORD_ID,
    MAX_DISCOUNTED,
    START,
    UNKNOWN,
    Smoothing,
    counts_at,
    good_turing_discounts,
    grams,
)
from threadmill.llm.frames import (
    StepScratch,
    keep,
    map_batches,
    sanitize_text,
    write_table,
)
from threadmill.llm.shards import (
    MESSAGE_SCHEMA,
    PART_SCHEMA,
    Columns,
    Routes,
    ShardedTable,
)
from threadmill.llm.texts import Texts
from threadmill.workspace import new_folder

# A task holds one block of this much text, or one shard with about as many n-grams as a block has tokens.
BLOCK_BYTES = 4 << 20

# Process partitions in waves: shuffling all their messages at once would take several times their size on disk.
_N_WAVES = 2

_METADATA_FILE = "model.json"
_COUNTS_SCHEMA = f"{PART_SCHEMA}, spectrum array<bigint>"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """A trained model. ``tables[k - 1]`` stores each k-gram's count and, below the highest order, its backoff weight.

    The weight is a ratio, stored as two exact masses: the discounted mass of the context's observed
    continuations, and the mass of the same words at the next lower order.
    """

    vocabulary: ShardedTable
    tables: list[ShardedTable]
    smoothing: Smoothing

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 3, uri: str | None = None
    ) -> KatzModel:
        """Train on the ``text`` column and write the model to a new folder, by default under the shared folder.

        Tokens are ASCII-lowercased words plus one end token per row; a null text has only the end token.
        Rows are not deduplicated, rare n-grams are not pruned, and texts may have any length.
        """
        with StepScratch(documents.sparkSession) as steps:
            return _fit(documents, F.lit(True), order, uri, steps)[0]

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> KatzModel:
        folder = Folder(spark, uri)
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        smoothing = Smoothing(**metadata["smoothing"])
        order = len(smoothing.discounts)

        def read_table(name: str, n_values: int) -> ShardedTable:
            parts = spark.read.schema(PART_SCHEMA).parquet(
                (folder / name).uri, recursiveFileLookup=True
            )
            return ShardedTable(parts, metadata["n_shards"], n_values)

        tables = [
            read_table(f"order-{k}", 1 if k == order else 3)
            for k in range(1, order + 1)
        ]
        return cls(read_table("words", 1), tables, smoothing)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of each document.

        Returns one row per input row, including duplicates and null IDs: ``doc_id``, ``n_tokens``,
        ``n_known`` (tokens seen in training), ``score`` (the log10 probability) and ``unigram_score`` (the
        same under an add-one unigram baseline). Out-of-vocabulary words all map to a single token, which
        receives the mass discounted from the unigrams. A null or empty text has only the end token.
        A model trained on no data gives a score of 0.
        """
        with StepScratch(documents.sparkSession) as steps:
            with StepScratch(documents.sparkSession) as text_steps:
                tokenized, size = _tokenize_corpus(documents, F.lit(False), text_steps)
                word_ids = text_steps.save(
                    self.vocabulary.ask(
                        tokenized, lambda block: block[-1:], size.n_blocks
                    )
                )
                blocks = steps.save(
                    _encode_blocks(tokenized, word_ids, self.vocabulary.n_shards)
                )
            return self._score_blocks(blocks, size, counts=[])

    @classmethod
    def fit_and_score(
        cls,
        documents: DataFrame,
        is_training: Column,
        order: int = 3,
        uri: str | None = None,
    ) -> tuple[KatzModel, DataFrame]:
        """``fit`` on the rows where ``is_training`` is true and ``score`` all rows, reading the texts only once."""
        with StepScratch(documents.sparkSession) as steps:
            model, blocks, size, counts = _fit(
                documents, is_training, order, uri, steps
            )
            return model, model._score_blocks(blocks, size, counts)

    def _score_blocks(
        self, blocks: DataFrame, size: _CorpusSize, counts: list[DataFrame]
    ) -> DataFrame:
        """Score encoded blocks. ``counts`` holds their per-order count replies from fitting, if any."""
        order, scored = len(self.tables), []
        score_block = partial(
            _score_block,
            order=order,
            n_shards=self.vocabulary.n_shards,
            smoothing=self.smoothing,
        )
        count_replies = [
            replies.selectExpr("*", f"{k} AS k", "true AS counted")
            for k, replies in enumerate(counts, 1)
        ]
        # Each lookup round reshuffles the tables, so waves with few requests share a round.
        n_held_out_blocks = size.n_blocks - size.n_training_blocks
        n_rounds = (
            math.ceil(_N_WAVES * n_held_out_blocks / size.n_blocks)
            if n_held_out_blocks > 0
            else 1
        )
        for round_index in range(n_rounds):
            waves, replies = range(round_index, _N_WAVES, n_rounds), list(count_replies)
            round_blocks = _filter_by_waves(blocks, *waves)
            with StepScratch(blocks.sparkSession) as steps:
                for k in range(order - 1 if counts else order, 0, -1):
                    fetched = self.tables[k - 1].ask(
                        round_blocks,
                        partial(_held_out_ngrams, k),
                        n_held_out_blocks // n_rounds,
                    )
                    replies.append(
                        steps.save(fetched).selectExpr(
                            "*", f"{k} AS k", "false AS counted"
                        )
                    )
                for wave in waves:
                    wave_replies = _filter_by_waves(
                        reduce(DataFrame.union, replies), wave
                    )
                    scored.append(
                        keep(
                            shards.map_parts_with_messages(
                                _filter_by_waves(blocks, wave),
                                wave_replies,
                                score_block,
                                _SCORES_SCHEMA,
                            )
                        )
                    )
        return reduce(DataFrame.union, scored)


class _CorpusSize(NamedTuple):
    """Sizes of the corpus and its training subset in full blocks, and the number of training tokens."""

    n_blocks: int
    n_training_blocks: int
    n_tokens: int


def _fit(
    documents: DataFrame,
    is_training: Column,
    order: int,
    uri: str | None,
    block_steps: StepScratch,
) -> tuple[KatzModel, DataFrame, _CorpusSize, list[DataFrame]]:
    """Fit a model and return it with all encoded blocks, the corpus size and the count replies for each order."""
    spark = documents.sparkSession
    folder = Folder(spark, uri) if uri else new_folder(spark, "katz-model")
    with StepScratch(spark) as steps:
        tokenized, size = _tokenize_corpus(documents, is_training, steps)
        # All texts send their keys to the aggregation; held-out texts contribute a count of zero.
        n_shards = max(size.n_blocks, 1)
        assign_ids = partial(_assign_word_ids, n_shards)
        vocabulary, word_ids = shards.count_keys(
            tokenized, _count_training_words, n_shards, assign_ids, PART_SCHEMA, steps
        )
        write_table(vocabulary, (folder / "words").uri)
        blocks = block_steps.save(_encode_blocks(tokenized, word_ids, n_shards))
    with StepScratch(spark) as steps:
        destinations = [
            *(steps.subfolder() for _ in range(1, order)),
            folder / f"order-{order}",
        ]
        tables, counts = zip(
            *(
                _count_ngrams(blocks, k, n_shards, dest.uri, block_steps)
                for k, dest in enumerate(destinations, 1)
            )
        )
        smoothing = _fit_smoothing(tables, size.n_tokens)
        for k in range(order - 1, 0, -1):
            _write_with_backoff(
                tables[k - 1], tables[k], k, n_shards, smoothing, folder / f"order-{k}"
            )
    folder.write_text(
        _METADATA_FILE,
        json.dumps({"n_shards": n_shards, "smoothing": asdict(smoothing)}),
    )
    return KatzModel.load(spark, folder.uri), blocks, size, list(counts)


def _tokenize_corpus(
    documents: DataFrame, is_training: Column, steps: StepScratch
) -> tuple[DataFrame, _CorpusSize]:
    """Tokenize the texts into blocks, each with its own local vocabulary.

    A block's columns are, in order: tokens, document IDs, per-document null-ID flags,
    per-document training flags, and word hashes.
    """
    training_flag = F.coalesce(is_training, F.lit(False)).cast("long").alias("trains")
    input_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_text(), training_flag
    )
    schema = "packed binary, n_blocks double, n_training_blocks double, n_tokens bigint"
    blocks = map_batches(input_df, _tokenize_block, schema, batch_bytes=BLOCK_BYTES)
    # Materialize the generated IDs so they stay stable across task retries.
    blocks_with_ids = blocks.withColumn("part", F.monotonically_increasing_id())
    saved, totals = steps.save_measured(
        blocks_with_ids, **{name: F.sum(name) for name in _CorpusSize._fields}
    )
    return saved, _CorpusSize(
        *(math.ceil(totals[name] or 0) for name in _CorpusSize._fields)
    )


def _tokenize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts(batch["text"]).ascii_lower()
    words = texts.words
    doc_ids = batch["doc_id"]
    training_flags = batch["trains"].to_numpy()
    local_ids, first_indices = factorize(words.hashes)
    bounds = sizes_to_bounds(words.per_text + 2)
    tokens = np.full(bounds[-1], END)
    tokens[bounds[:-1]] = START
    tokens[ranges(bounds[:-1] + 1, words.per_text)] = FIRST_WORD_ID + local_ids
    doc_columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().cast(pa.int64()).to_numpy(),
        training_flags,
    ]
    return pa.record_batch(
        {
            "packed": [
                shards.pack([tokens, *doc_columns, words.hashes[first_indices]])
            ],
            "n_blocks": [len(texts.data) / BLOCK_BYTES],
            "n_training_blocks": [training_flags @ np.diff(texts.bounds) / BLOCK_BYTES],
            "n_tokens": [training_flags @ (words.per_text + 1)],
        }
    )


def _training_mask(block: Columns) -> np.ndarray:
    """Return a boolean mask of the tokens that belong to training texts."""
    tokens, _, _, training_flags, *_ = block
    return np.repeat(
        training_flags > 0, np.diff(np.flatnonzero(tokens == START), append=len(tokens))
    )


def _count_training_words(block: Columns) -> Columns:
    tokens, *_, word_hashes = block
    return [
        word_hashes,
        np.bincount(
            tokens[_training_mask(block)], minlength=FIRST_WORD_ID + len(word_hashes)
        )[FIRST_WORD_ID:],
    ]


def _assign_word_ids(
    n_shards: int, shard: int, keys: Columns, counts: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Assign word IDs that are unique across shards. Frequent words get small IDs, which compress well."""
    word_ids = (
        FIRST_WORD_ID
        + np.argsort(np.argsort(-counts, kind="stable")) * n_shards
        + shard
    )
    return (
        pa.table({"part": [shard], "packed": [shards.pack([*keys, word_ids])]}),
        word_ids,
    )


def _encode_blocks(
    tokenized: DataFrame, word_ids: DataFrame, n_shards: int
) -> DataFrame:
    """Replace each block's word hashes with a mapping from local token IDs to global vocabulary IDs."""

    def encode_block(part: int, block: Columns, replies: pa.Table) -> pa.Table:
        tokens, *doc_columns, word_hashes = block
        rows, (global_ids,) = Routes([word_hashes], n_shards).answers(replies)
        global_ids = np.concatenate([np.arange(FIRST_WORD_ID), global_ids[rows]])
        return pa.table(
            {
                "part": [part],
                "packed": [shards.pack([tokens, *doc_columns, global_ids])],
            }
        )

    return shards.map_parts_with_messages(
        tokenized, word_ids, encode_block, PART_SCHEMA
    )


def _extract_ngrams(order: int, block: Columns) -> Columns:
    """Return the n-gram at each token position, or just the block's vocabulary for order 1."""
    return grams(block[-1].take(block[0]), order) if order > 1 else block[-1:]


def _held_out_indices(order: int, block: Columns) -> np.ndarray:
    """Return the indices into ``_extract_ngrams`` that held-out texts need (all, if there is no training text)."""
    indices = np.flatnonzero(~_training_mask(block))
    return indices if order > 1 else np.union1d([UNKNOWN], block[0][indices])


def _held_out_ngrams(order: int, block: Columns) -> Columns:
    indices = _held_out_indices(order, block)
    return [column.take(indices) for column in _extract_ngrams(order, block)]


def _count_ngrams(
    blocks: DataFrame, order: int, n_shards: int, uri: str, reply_steps: StepScratch
) -> tuple[DataFrame, DataFrame]:
    """Count the n-grams of one order, returning the count table and the replies with each block's counts.

    Each shard has a ``spectrum``: the frequency of frequencies for small counts. The all-``START``
    n-gram is a context but not an event, and its count is the number of texts.
    """

    def finalize_shard(
        shard: int, keys: Columns, counts: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        event_counts = counts[keys[-1] != START]
        spectrum = np.bincount(
            np.minimum(event_counts, MAX_DISCOUNTED + 2), minlength=MAX_DISCOUNTED + 3
        )
        return (
            pa.table(
                {
                    "part": [shard],
                    "packed": [shards.pack([*keys, counts])],
                    "spectrum": [spectrum],
                }
            ),
            counts,
        )

    def count_occurrences(block: Columns) -> Columns:
        is_training = _training_mask(block)
        counts = (
            is_training.astype(np.int64)
            if order > 1
            else np.bincount(block[0][is_training], minlength=len(block[-1]))
        )
        return [*_extract_ngrams(order, block), counts]

    with StepScratch(blocks.sparkSession) as steps:
        table, replies = shards.count_keys(
            blocks, count_occurrences, n_shards, finalize_shard, _COUNTS_SCHEMA, steps
        )
        return write_table(table, uri), reply_steps.save(replies)


def _fit_smoothing(count_tables: Sequence[DataFrame], n_tokens: int) -> Smoothing:
    exploded = [
        table.select(F.lit(k).alias("k"), F.posexplode("spectrum"))
        for k, table in enumerate(count_tables)
    ]
    spectra = np.zeros((len(count_tables), MAX_DISCOUNTED + 3), np.int64)
    for k, count, n_grams in (
        reduce(DataFrame.union, exploded).groupBy("k", "pos").sum("col").collect()
    ):
        spectra[k, count] = n_grams
    discounts = [good_turing_discounts(spectrum) for spectrum in spectra.tolist()]
    unknown_mass = spectra[0] @ np.take(
        discounts[0], np.arange(spectra.shape[1]), mode="clip"
    )
    return Smoothing(n_tokens, int(spectra[0].sum()), int(unknown_mass), discounts)


def _write_with_backoff(
    table: DataFrame,
    higher_order_table: DataFrame,
    order: int,
    n_shards: int,
    smoothing: Smoothing,
    folder: Folder,
) -> None:
    """Write ``table`` with each n-gram's two backoff masses, summed over its continuations in ``higher_order_table``."""

    def emit_context_masses(
        shard: int, columns: Columns, replies: pa.Table
    ) -> pa.Table:
        *keys, counts = columns
        rows, (suffix_counts,) = Routes(keys[1:], n_shards).answers(replies)
        masses = (
            smoothing.kept_mass(counts, order + 1),
            smoothing.kept_mass(suffix_counts, order)[rows],
        )
        return Routes(keys[:-1], n_shards).messages(
            shard, *(mass * (keys[-1] != START) for mass in masses)
        )

    def add_masses(shard: int, columns: Columns, messages: pa.Table) -> pa.Table:
        received = shards.unpack_all(messages) or [columns[0][:0]] * (order + 2)
        matched, rows = shards.match_keys(received[:order], columns[:order])
        masses = [
            shards.sum_by(rows, mass[matched], len(columns[0]))
            for mass in received[order:]
        ]
        return pa.table({"part": [shard], "packed": [shards.pack(columns + masses)]})

    with StepScratch(table.sparkSession) as steps:
        with StepScratch(table.sparkSession) as reply_steps:
            suffix_replies = ShardedTable(table, n_shards, 1).ask(
                higher_order_table, lambda columns: columns[1:-1], n_shards
            )
            masses = shards.map_parts_with_messages(
                higher_order_table,
                reply_steps.save(suffix_replies),
                emit_context_masses,
                MESSAGE_SCHEMA,
            )
            context_masses = steps.save(shards.deliver(masses, n_shards, n_summed=2))
        for wave in range(_N_WAVES):
            weighted = shards.map_parts_with_messages(
                _filter_by_waves(table, wave),
                _filter_by_waves(context_masses, wave),
                add_masses,
                PART_SCHEMA,
            )
            write_table(weighted, (folder / f"wave-{wave}").uri)


def _filter_by_waves(parts: DataFrame, *waves: int) -> DataFrame:
    return parts.filter(F.pmod(F.xxhash64("part"), F.lit(_N_WAVES)).isin(*waves))


def _unpack_replies(
    order: int, block: Columns, replies: pa.Table, n_shards: int
) -> Fetched:
    """Unpack one order's replies for the keys from ``_extract_ngrams``. Masses that no text can need stay zero."""
    matches_order = pc.field("k") == order
    is_count_reply = pc.field("counted")
    count_replies = replies.filter(matches_order & is_count_reply)
    lookup_replies = replies.filter(matches_order & ~is_count_reply)
    keys = _extract_ngrams(order, block)
    if not len(count_replies):
        return Routes(keys, n_shards).answers(lookup_replies)
    rows, (counts,) = Routes(keys, n_shards).answers(count_replies)
    masses = np.zeros((2, len(counts)), np.int64)
    if len(lookup_replies):
        indices = _held_out_indices(order, block)
        lookup_rows, (_, *columns) = Routes(
            [key.take(indices) for key in keys], n_shards
        ).answers(lookup_replies)
        for mass, column in zip(masses, columns):
            mass[rows.take(indices)] = column.take(lookup_rows)
    return rows, [counts, *masses]


def _score_block(
    _part: int,
    block: Columns,
    replies: pa.Table,
    order: int,
    n_shards: int,
    smoothing: Smoothing,
) -> pa.Table:
    tokens, doc_ids, is_null, *_ = block
    (word_rows, word_columns), *higher_orders = (
        _unpack_replies(k, block, replies, n_shards) for k in range(1, order + 1)
    )
    lookups = [(word_rows.take(tokens), word_columns), *higher_orders]
    positions = np.flatnonzero(tokens != START)
    bounds = np.searchsorted(
        positions, np.append(np.flatnonzero(tokens == START), len(tokens))
    )
    counts = counts_at(lookups[0], positions)
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null > 0),
            "n_tokens": np.diff(bounds),
            "n_known": sum_by_group(counts > 0, bounds),
            "unigram_score": sum_by_group(
                np.log10((counts + 1) / (smoothing.n_tokens + smoothing.n_types + 1)),
                bounds,
            ),
            "score": sum_by_group(
                smoothing.log_probabilities(lookups, positions, order), bounds
            ),
        }
    )
