"""Task-level search for benchmark contamination in documents: candidate retrieval, then verification."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from threadmill.llm.arrays import sizes_to_bounds, cache_sized_slices
from threadmill.llm.latent import (
    BAND_FLOATS,
    N_FEATURES,
    PASSAGE_TERMS,
    STRIDE,
    Passages,
    from_bands,
    to_bands,
    passage_sums,
    extract_terms,
)

# Long items are compared in excerpts of this many terms, so a partial copy still counts as a leak.
EXCERPT_TERMS = 64

# Target number of item passages per cluster. Each passage is then indexed in several of its nearest clusters.
CLUSTER_SIZE = 128
_CLUSTERS_PER_VECTOR = 3
_TRAINING_SAMPLES_PER_CLUSTER = 32
_KMEANS_ITERATIONS = 4

# A passage that is close in the latent space must also contain this fraction of the probe's term weight.
_MIN_SHARED_WEIGHT = 0.2

# Up to this many probes, a task precomputes their inner products with every feature, using at most 32 MB.
_MAX_PRECOMPUTED_PROBES = 1 << 10

_QUANTIZATION_SCALE = 127
_SCALING_BATCH_SIZE = 256
_SEARCH_BATCH_SIZE = 64 * _SCALING_BATCH_SIZE
_COMPARISON_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class LeakOptions:
    """Options for candidate retrieval and verification.

    ``rank`` is the dimension of the latent space, which is fitted on all benchmark and corpus
    passages. A passage is a candidate if its cosine similarity in that space is at least ``min_cosine``.
    Its *overlap* is the length of the longest common subsequence of terms, as a fraction of the item.
    It is a leak if the overlap is at least ``copy_overlap``, or at least ``paraphrase_overlap`` when
    ``answer_share`` of the answer, weighted by IDF, is also present. An item with fewer than ``min_terms``
    terms could match by chance, so its length counts as ``min_terms`` unless the document is even shorter.
    """

    rank: int = 256
    min_cosine: float = 0.45
    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.5
    answer_share: float = 0.5
    min_terms: int = 8


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, using the bit-parallel Allison-Dix algorithm."""
    masks: dict[int, int] = defaultdict(int)
    for position, value in enumerate(left):
        masks[value] |= 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for value in right:
        matched = unmatched & masks.get(value, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


class _Terms(NamedTuple):
    hashes: np.ndarray
    bounds: np.ndarray

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )


def _iter_band_sums(
    passages: Passages, batch: slice, bands: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """For each band, yield its sum over the terms of each passage in the batch."""
    first_strides = passages.first[batch]
    strides = passages.strides[first_strides[0] : first_strides[-1] + 2]
    rows = first_strides - first_strides[0]
    return (sums.take(rows, axis=0) for sums in passage_sums(bands, strides))


def _embed_passages(
    passages: Passages, term_vectors: np.ndarray, rank: int, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield the passages' L2-normalized latent embeddings in batches of ``batch_size``."""
    for start in range(0, len(passages.first), batch_size):
        bands = (band.astype(np.float32, copy=False) for band in term_vectors)
        sums = list(_iter_band_sums(passages, slice(start, start + batch_size), bands))
        embeddings = np.empty((len(sums[0]), rank), np.float32)
        for row in range(0, len(embeddings), _SCALING_BATCH_SIZE):
            chunk = slice(row, row + _SCALING_BATCH_SIZE)
            embeddings[chunk] = _l2_normalize(
                from_bands([band[chunk] for band in sums], rank)
            )
        yield embeddings


class InnerProductBounds:
    """Upper bounds on the inner products between passages and ``targets``.

    A passage's product is the sum of its terms' precomputed products, so a query needs no multiplication.
    Term products are quantized so that a passage's sum fits in 16 bits, and rounded up so it never underestimates.
    """

    def __init__(self, term_vectors: np.ndarray, targets: np.ndarray):
        self.targets = targets
        self._starts = range(0, len(targets), 2 * BAND_FLOATS)
        self._bands, self._units = [], []
        for start in self._starts:
            products = term_vectors @ targets[start : start + self._starts.step].T
            self._units.append(
                (np.abs(products).max() or 1)
                / (np.iinfo(np.int16).max // PASSAGE_TERMS - 1)
            )
            self._bands.append(np.ceil(products / self._units[-1]).astype(np.int16))

    def reaching(
        self, passages: Passages, batch: slice, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the batch rows and target indices whose inner product may be positive and meet ``thresholds``."""
        pairs = [np.zeros((2, 0), np.int32)]
        for start, scale, bounds in zip(
            self._starts, self._units, _iter_band_sums(passages, batch, self._bands)
        ):
            quantized_thresholds = np.clip(
                thresholds / scale, 1, np.iinfo(np.int16).max
            ).astype(np.int16)
            rows, columns = np.divmod(
                np.flatnonzero(bounds >= quantized_thresholds[:, None]), bounds.shape[1]
            )
            pairs.append(np.array([rows, start + columns], np.int32))
        return np.hstack(pairs)


class ClusterIndex:
    """An index of int8 embeddings, clustered by spherical k-means so a search scans only the nearest clusters."""

    def __init__(self, embeddings: np.ndarray):
        self._directions = embeddings
        n_clusters = len(embeddings) // CLUSTER_SIZE
        self._n_searched = math.ceil(2 * math.sqrt(n_clusters))
        self._centres = None
        if _CLUSTERS_PER_VECTOR * self._n_searched < n_clusters:
            self._centres = _fit_kmeans(
                embeddings[:: CLUSTER_SIZE // _TRAINING_SAMPLES_PER_CLUSTER], n_clusters
            )
            self._members = self._by_cluster(embeddings, _CLUSTERS_PER_VECTOR)

    def close_to(
        self, queries: np.ndarray, min_cosines: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of matching queries and indexed embeddings.

        Queries must be unit vectors. ``min_cosines`` holds the similarity threshold of each embedding.
        """
        if self._centres is None:
            search_groups = [
                (np.arange(len(queries)), np.arange(len(self._directions)))
            ]
        else:
            search_groups = zip(
                self._by_cluster(queries, self._n_searched), self._members
            )
        for query_rows, members in search_groups:
            scaled = (
                self._directions[members]
                / (_QUANTIZATION_SCALE * min_cosines[members, None])
            ).T
            for start in range(
                0, len(query_rows) if len(members) else 0, _COMPARISON_BATCH_SIZE
            ):
                batch = query_rows[start : start + _COMPARISON_BATCH_SIZE]
                rows, columns = np.divmod(
                    np.flatnonzero(queries[batch] @ scaled >= 1), len(members)
                )
                yield batch[rows], members[columns]

    def _by_cluster(self, vectors: np.ndarray, n_nearest: int) -> list[np.ndarray]:
        """Assign each vector to its ``n_nearest`` clusters and return the vector indices for each cluster."""
        batches = np.array_split(vectors, len(vectors) // _COMPARISON_BATCH_SIZE + 1)
        nearest = [
            np.argpartition(batch @ self._centres.T, -n_nearest)[:, -n_nearest:].ravel()
            for batch in batches
        ]
        clusters = np.concatenate(nearest)
        bounds = sizes_to_bounds(np.bincount(clusters, minlength=len(self._centres)))
        return np.split(np.argsort(clusters, kind="stable") // n_nearest, bounds[1:-1])


def _fit_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit spherical k-means centroids, subtracting the mean first because it does not help separate clusters."""
    sample = _l2_normalize(sample - sample.mean(axis=0, dtype=np.float32))
    centroids = sample[np.linspace(0, len(sample) - 1, n_clusters, dtype=int)]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(sample, len(sample) // _COMPARISON_BATCH_SIZE + 1)
        np.add.at(
            centroids,
            np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches]),
            sample,
        )
        centroids = _l2_normalize(centroids)
    return centroids


class ItemIndex:
    """A latent-space index of benchmark items (``item_id``, ``text``, ``answer``), whose passages are the *probes*."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        projection: np.ndarray,
        options: LeakOptions,
    ):
        self.item_ids = items["item_id"].combine_chunks()
        self._idf = idf
        self._options = options
        terms = extract_terms(items["text"])
        answers = extract_terms(items["answer"])
        self._terms = _Terms(terms.hashes, terms.bounds)
        self._answers = _Terms(answers.hashes, answers.bounds)
        probes = Passages(terms)
        self._items = probes.text
        self._offsets = probes.offset
        self._features = probes.features.astype(np.int16)
        self._term_vectors = to_bands(projection, BAND_FLOATS)
        self._rank = projection.shape[1]
        self._term_vectors *= idf[:, None]

        embedding_batches = _embed_passages(
            probes, self._term_vectors, self._rank, _COMPARISON_BATCH_SIZE
        )
        quantized = [
            np.rint(_QUANTIZATION_SCALE * batch).astype(np.int8)
            for batch in embedding_batches
        ]
        self._probes = np.concatenate([np.zeros((0, self._rank), np.int8), *quantized])
        self._clusters = ClusterIndex(self._probes)
        # Lower the threshold for items shorter than a passage, since surrounding words reduce the similarity.
        fill_ratios = np.minimum(terms.per_text[probes.text] / PASSAGE_TERMS, 1)
        self._least_cosines = (options.min_cosine * np.sqrt(fill_ratios)).astype(
            np.float32
        )

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield (passage, probe) index pairs that meet both the cosine and shared term weight thresholds."""
        self._term_vectors = self._term_vectors.astype(np.float32, copy=False)
        search = (
            self._by_bounds
            if len(self._probes) <= _MAX_PRECOMPUTED_PROBES
            else self._by_clusters
        )
        for rows, probes in search(passages):
            yield from zip(rows.tolist(), probes.tolist())

    def _by_clusters(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i, vectors in enumerate(
            _embed_passages(
                passages, self._term_vectors, self._rank, _SEARCH_BATCH_SIZE
            )
        ):
            for rows, probes in self._clusters.close_to(vectors, self._least_cosines):
                for chunk in cache_sized_slices(len(rows)):
                    yield self._sharing_terms(
                        passages, i * _SEARCH_BATCH_SIZE + rows[chunk], probes[chunk]
                    )

    def _by_bounds(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan all passage-probe pairs, computing the exact cosine only if its upper bound meets the threshold."""
        for start in range(0, len(passages.first), _SEARCH_BATCH_SIZE):
            batch = slice(start, start + _SEARCH_BATCH_SIZE)
            sums = list(_iter_band_sums(passages, batch, self._term_vectors))
            norms = np.sqrt(sum(map(np.square, sums)).sum(axis=1))
            candidate_rows, candidate_probes = self._bounds.reaching(
                passages, batch, norms
            )
            for chunk in cache_sized_slices(len(candidate_rows)):
                rows, probes = self._sharing_terms(
                    passages, start + candidate_rows[chunk], candidate_probes[chunk]
                )
                vectors = _l2_normalize(
                    from_bands(
                        [band.take(rows - start, axis=0) for band in sums], self._rank
                    )
                )
                is_close = (
                    np.einsum("ij,ij->i", vectors, self._bounds.targets[probes]) >= 1
                )
                yield rows[is_close], probes[is_close]

    @cached_property
    def _bounds(self) -> InnerProductBounds:
        """Bounds with probes scaled so that a passage matches if their inner product is at least its L2 norm."""
        targets = self._probes / (_QUANTIZATION_SCALE * self._least_cosines[:, None])
        return InnerProductBounds(from_bands(self._term_vectors, self._rank), targets)

    def _sharing_terms(
        self, passages: Passages, rows: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_features = self._features[probes]
        passage_features = passages.strides[
            passages.first[rows, None] + np.arange(2)
        ].reshape(-1, PASSAGE_TERMS)
        is_shared = (
            (
                probe_features.T.copy()
                == passage_features.T.astype(np.int16, order="C")[:, None]
            )
            .any(axis=0)
            .T
        )
        weights = np.square(self._idf.take(probe_features))
        meets_threshold = (weights * is_shared).sum(
            axis=1
        ) >= _MIN_SHARED_WEIGHT * weights.sum(axis=1)
        return rows[meets_threshold], probes[meets_threshold]

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], float]:
        """Return the maximum overlap for each (text index, item index) pair that counts as a leak."""
        spans, max_overlaps = extract_terms(texts), {}
        passages = Passages(spans)
        terms = _Terms(spans.hashes, spans.bounds)
        for passage, probe in set(self.candidates(passages)):
            pair = int(passages.text[passage]), int(self._items[probe])
            if max_overlaps.get(pair, 0) < 1:
                overlap = self._verify(
                    terms.of_text(pair[0]), passages.offset[passage], probe
                )
                if overlap > max_overlaps.get(pair, 0):
                    max_overlaps[pair] = overlap
        return max_overlaps

    def _verify(self, document: np.ndarray, offset: int, probe: int) -> float:
        """Return the item's overlap with the region around a candidate passage, or 0 if it is not a leak."""
        options = self._options
        item = self._items[probe]
        item_offset = self._offsets[probe]
        terms = self._terms.of_text(item)
        answer = self._answers.of_text(item)
        excerpt_start = max(min(item_offset - STRIDE, len(terms) - EXCERPT_TERMS), 0)
        excerpt = terms[excerpt_start : excerpt_start + EXCERPT_TERMS]
        aligned = offset - (item_offset - excerpt_start)
        start = max(aligned - STRIDE, 0)
        end = max(aligned + len(excerpt), offset + PASSAGE_TERMS) + STRIDE
        lcs_length = common_subsequence_length(
            excerpt.tolist(), document[start:end].tolist()
        )
        overlap = lcs_length / max(len(excerpt), min(options.min_terms, len(document)))
        if overlap >= options.copy_overlap:
            return overlap
        if overlap < options.paraphrase_overlap or lcs_length < options.min_terms:
            return 0.0
        answer = answer if len(answer) else excerpt[-len(excerpt) // 4 :]
        weights = self._idf[np.maximum(answer & (N_FEATURES - 1), 1)]
        is_present = np.isin(answer, document[start : end + len(answer)])
        return (
            overlap
            if weights[is_present].sum() >= options.answer_share * weights.sum()
            else 0.0
        )
