"""Inverted index shard and MaxScore search (Turtle and Flood, 1995) with term-pair upper bounds.

A document's score is the sum of weight times impact over the query's terms. Impacts come from the
index and weights from the query. To support arbitrary weights, each term pair stores the Pareto
frontier of impacts over the documents containing both terms, which includes the joint maximum.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges, runs
from plumbline.llm.words import NOT_ALPHANUMERIC, split_words

_IMPACT_BITS = 20
_IMPACT_MASK = (1 << _IMPACT_BITS) - 1
# Maximum number of cells in the term-by-document impact table used to intersect posting lists.
_TABLE_CELLS = 1 << 19


class Bm25(NamedTuple):
    """BM25 in integer arithmetic, so scores and ties do not depend on summation order.

    `n_docs` counts documents with at least one term, and `n_terms` counts all term occurrences.
    """

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        idf_ratio = (2 * self.n_docs + 2) / (2 * doc_freqs + 1)
        return np.floor(1000 * np.log(idf_ratio)).astype(np.int64)

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization term for each document."""
        scaled_lengths = (
            doc_lengths.astype(object) * self.b_percent * self.n_docs // self.n_terms
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))

    @staticmethod
    def impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Convert term frequencies to impact scores of at most one million."""
        term_freqs = term_freqs.astype(np.int64)
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


class Queries(NamedTuple):
    """Distinct terms per query, flattened: `owners` are query indices, `numbers` index `terms`."""

    terms: pa.Array
    owners: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Queries":
        words = split_words(texts, NOT_ALPHANUMERIC)
        terms, term_ids = words.numbered()
        distinct_keys = np.unique(parent_indices(words.counts) * len(terms) + term_ids)
        return cls(terms, *np.divmod(distinct_keys, max(len(terms), 1)))

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each of `terms` in a shard's vocabulary, or -1 if it is missing."""
        query_term_ids = pc.index_in(vocabulary, value_set=self.terms)
        term_ids = np.full(len(self.terms), -1)
        term_ids[query_term_ids.drop_null().to_numpy()] = pc.indices_nonzero(
            query_term_ids.is_valid()
        )
        return term_ids

    def in_search_order(self, vocabulary: pa.Array, list_lengths: np.ndarray) -> tuple:
        """Return query and term ids for terms in a shard, by query, longest posting list first."""
        term_ids = self.places_in(vocabulary)[self.numbers]
        query_ids = self.owners[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        order = np.lexsort(
            (term_ids, -list_lengths[term_ids].astype(np.int64), query_ids)
        )
        return query_ids[order], term_ids[order]


class Shard(NamedTuple):
    """Index shard with 0-based document ids and term pairs keyed `first * len(terms) + second`."""

    terms: pa.Array
    list_lengths: np.ndarray
    max_impacts: np.ndarray
    doc_lengths: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    pair_lengths: np.ndarray
    pair_impacts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, scorer: Bm25, expected_queries: Queries) -> "Shard":
        """Index every term, plus term pairs adjacent in the search order of `expected_queries`."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        n_docs = len(texts)
        terms, term_ids = words.numbered()
        occurrences = np.sort(
            term_ids.astype(np.int64) * n_docs + parent_indices(words.counts)
        )
        run_starts, term_freqs = runs(occurrences)
        postings = occurrences[run_starts]
        list_lengths = np.bincount(postings // n_docs)
        doc_ids = postings % n_docs

        pairs = _adjacent_term_pairs(
            *expected_queries.in_search_order(terms, list_lengths), len(terms)
        )
        pairs = np.unique(pairs[pairs >= 0])
        offsets = lengths_to_offsets(list_lengths)
        impacts = scorer.impacts(term_freqs, scorer.damping(words.counts)[doc_ids])

        def compute_pair_frontiers(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            first_terms, second_terms = np.divmod(batch, len(terms))
            table_terms, table_rows = np.unique(first_terms, return_inverse=True)
            impact_table = np.zeros(len(table_terms) * n_docs, np.int32)
            table_postings = concat_ranges(
                offsets[table_terms], list_lengths[table_terms]
            )
            impact_table[
                parent_indices(list_lengths[table_terms]) * n_docs
                + doc_ids[table_postings]
            ] = impacts[table_postings]

            lengths = list_lengths[second_terms]
            second_postings = concat_ranges(offsets[second_terms], lengths)
            first_impacts = impact_table[
                np.repeat(table_rows * n_docs, lengths) + doc_ids[second_postings]
            ]
            return _pareto_frontier(
                *_pareto_candidates(first_impacts, impacts[second_postings], lengths),
                len(batch),
            )

        batch_size = max(_TABLE_CELLS // n_docs, 1)
        batches = np.split(pairs, range(batch_size, len(pairs), batch_size))
        frontiers = map(np.concatenate, zip(*map(compute_pair_frontiers, batches)))
        max_impacts = _segment_max(impacts, list_lengths)
        return cls(
            terms,
            list_lengths,
            max_impacts,
            words.counts,
            doc_ids,
            term_freqs,
            pairs,
            *frontiers,
        )


class ShardSearch:
    """Search one shard for a batch of queries, using a score upper bound for each query prefix.

    Independent bounds sum the per-term maxima. Here, two adjacent terms with an indexed pair
    contribute only the largest of their joint maximum and their two individual maxima, and the
    pairing that gives the tightest bound is used.
    """

    def __init__(
        self, shard: Shard, scorer: Bm25, queries: Queries, weights: np.ndarray
    ):
        self._shard = shard
        self._damping = scorer.damping(shard.doc_lengths)
        self._owners, term_ids = queries.in_search_order(
            shard.terms, shard.list_lengths
        )
        # The extra last slot receives the weights of terms missing from the shard (index -1).
        term_weights = np.zeros(len(shard.terms) + 1, np.int64)
        term_weights[queries.places_in(shard.terms)] = weights
        offsets = lengths_to_offsets(shard.list_lengths)
        self._weights, self._starts, self._ends = (
            term_weights[term_ids],
            *offsets[[term_ids, term_ids + 1]],
        )
        self._alone = self._weights * shard.max_impacts[term_ids]
        self._paired = self._pair_bounds(
            _adjacent_term_pairs(self._owners, term_ids, len(shard.terms))
        )
        self.n_scored = 0

    def _pair_bounds(self, pairs: np.ndarray) -> np.ndarray:
        """Return an upper bound on the combined score of each term and its predecessor."""
        shard = self._shard
        bounds = self._alone + np.roll(self._alone, 1)
        matched_idx = np.flatnonzero(np.isin(pairs, shard.pairs))
        pair_idx = shard.pairs.searchsorted(pairs[matched_idx])
        lengths = shard.pair_lengths[pair_idx].astype(np.int64)
        packed_impacts = shard.pair_impacts[
            concat_ranges(lengths_to_offsets(shard.pair_lengths)[pair_idx], lengths)
        ]
        first_weights, second_weights = (
            np.repeat(self._weights[matched_idx - lag], lengths) for lag in (1, 0)
        )
        joint_scores = first_weights * (
            packed_impacts >> _IMPACT_BITS
        ) + second_weights * (packed_impacts & _IMPACT_MASK)
        single_term_max = np.maximum(
            self._alone[matched_idx - 1], self._alone[matched_idx]
        )
        bounds[matched_idx] = np.maximum(
            _segment_max(joint_scores, lengths), single_term_max
        )
        return bounds

    def _impacts(self, postings: np.ndarray | slice) -> np.ndarray:
        shard = self._shard
        return Bm25.impacts(shard.counts[postings], self._damping[shard.docs[postings]])

    def reaching(
        self, query_id: int, threshold: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents and scores, including every top-`k` document that meets the threshold.

        Posting lists are scanned in full, shortest first, while an unseen document could still meet
        the threshold. Longer lists are only probed for the remaining candidates. Partial scores
        raise the threshold as the search proceeds.
        """
        start, end = self._owners.searchsorted([query_id, query_id + 1]).tolist()
        # `bounds[n + 1]` is the upper bound for the query's first n terms.
        bounds = [1 << 62, 0]
        for term_bound, pair_bound in zip(
            *(b[start:end].tolist() for b in (self._alone, self._paired))
        ):
            bounds.append(min(bounds[-1] + term_bound, bounds[-2] + pair_bound))

        scores = np.zeros(len(self._damping), np.int64)
        candidates = np.arange(len(self._damping))
        for term in reversed(range(start, end)):
            if (bound := bounds.pop()) < threshold:
                candidates = candidates[scores[candidates] >= threshold - bound]
                if not len(candidates):
                    break
            postings = self._postings(term, candidates)
            doc_ids = self._shard.docs[postings]
            scores[doc_ids] += self._weights[term] * self._impacts(postings)
            if len(doc_ids) >= k:
                threshold = max(threshold, int(np.partition(scores[doc_ids], -k)[-k]))
            self.n_scored += len(doc_ids)
        candidates = candidates[scores[candidates] >= threshold]
        return candidates, scores[candidates]

    def _postings(self, term: int, candidates: np.ndarray) -> np.ndarray | slice:
        """Return the term's postings for the candidates, or its full list if that is shorter."""
        start = self._starts[term]
        end = self._ends[term]
        doc_ids = self._shard.docs
        if end - start <= len(candidates):
            return slice(start, end)
        positions = start + doc_ids[start : end - 1].searchsorted(
            candidates.astype(doc_ids.dtype)
        )
        return positions[doc_ids[positions] == candidates]


def _adjacent_term_pairs(
    query_ids: np.ndarray, term_ids: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return the pair key of each term and its predecessor, or -1 for a query's first term."""
    return np.where(
        np.diff(query_ids, prepend=-1) == 0,
        np.roll(term_ids, 1) * n_terms + term_ids,
        -1,
    )


def _pareto_candidates(
    first: np.ndarray, second: np.ndarray, lengths: np.ndarray
) -> tuple:
    """Return the pair index and impacts of entries that have both terms and may be Pareto-optimal.

    A pair's entry with the largest impact sum dominates nearly all others, so filtering against it
    avoids sorting them.
    """
    sum_keys = ((first + second) << _IMPACT_BITS | second) * (first > 0)
    max_keys = np.maximum.reduceat(sum_keys, lengths_to_offsets(lengths)[:-1])
    best_second = max_keys & _IMPACT_MASK
    best_first = (max_keys >> _IMPACT_BITS) - best_second
    is_candidate = (first >= np.repeat(best_first, lengths)) | (
        second > np.repeat(best_second, lengths)
    )
    candidate_idx = np.flatnonzero(is_candidate & (first > 0))
    return (
        lengths.cumsum().searchsorted(candidate_idx, "right"),
        first[candidate_idx].astype(np.int64),
        second[candidate_idx],
    )


def _pareto_frontier(
    pair_idx: np.ndarray, first: np.ndarray, second: np.ndarray, n_pairs: int
) -> tuple:
    """Return the number of non-dominated entries per pair, and their bit-packed impacts."""
    descending_keys = (_IMPACT_MASK - first) << _IMPACT_BITS | (_IMPACT_MASK - second)
    order = np.argsort(pair_idx << 2 * _IMPACT_BITS | descending_keys)
    running_max = np.maximum.accumulate(pair_idx[order] << _IMPACT_BITS | second[order])
    frontier_idx = order[np.diff(running_max, prepend=-1) > 0]
    return (
        np.bincount(pair_idx[frontier_idx], minlength=n_pairs),
        first[frontier_idx] << _IMPACT_BITS | second[frontier_idx],
    )


def _segment_max(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment, or 0 for an empty segment."""
    maxima = np.zeros(len(lengths), np.int64)
    np.maximum.at(maxima, parent_indices(lengths), values)
    return maxima
