"""A BM25 index of short test items, searched with block-max WAND."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripwright.llm.texts import Texts

K1, LENGTH_SHARE = 1.2, 0.75
BLOCK = 32  # postings that share one upper bound


@dataclass
class ItemStatistics:
    """What BM25 needs to know of all items, however many indexes they are spread over.

    ``holders`` has the number of items that hold each word; ``words`` has the words'
    hashes in ascending order, those of one index at least.
    """

    items: int
    mean_words: float
    most_words: int
    words: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> ItemStatistics:
        pairs = np.unique(np.stack([texts.word_hashes(), texts.text_of_word.astype(np.uint64)], axis=1), axis=0)
        sizes = texts.n_words
        return cls(len(texts), float(sizes.mean()), int(sizes.max()), *np.unique(pairs[:, 0], return_counts=True))


class ItemIndex:
    """Postings of each word: the items that hold it, with the part of their own score that it gives.

    An item's score is divided by what its own text would score, so 1 means that all its
    words were found, and one threshold serves items of any length.  If ``texts`` are only
    a part of the items, ``known`` has the statistics of all.
    """

    def __init__(self, texts: list[str], known: ItemStatistics | None = None):
        items = Texts.of(pc.utf8_lower(pa.array(texts, pa.string())))
        known = known or ItemStatistics.of(items)
        words, self.n_words = items.word_hashes(), items.n_words
        pairs = np.stack([words, items.text_of_word.astype(np.uint64)], axis=1)
        pairs, counts = np.unique(pairs, axis=0, return_counts=True)
        self.vocabulary, term, holders = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
        item = pairs[:, 1].astype(np.int64)
        self.most_words = known.most_words
        everywhere = known.holders[np.searchsorted(known.words, self.vocabulary)]
        rarity = np.log1p((known.items - everywhere + 0.5) / (everywhere + 0.5))
        relative = 1 - LENGTH_SHARE + LENGTH_SHARE * self.n_words / max(1.0, known.mean_words)
        weight = rarity[term] * counts * (K1 + 1) / (counts + K1 * relative[item])
        weight /= np.bincount(item, weight, len(items))[item]
        order = np.lexsort((item, term))
        item, weight = item[order], weight[order]
        ends = np.concatenate([[0], np.cumsum(holders)]).astype(int)
        self.items, self.weights, self.ends = item, weight, ends
        self.postings = [(item[a:b].tolist(), weight[a:b].tolist()) for a, b in zip(ends, ends[1:])]
        self.block_most = [[max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for _, w in self.postings]
        self.most = np.array([max(b) for b in self.block_most])
        # Words from the most frequent down, and the most that the first k of them give to any item.
        self.rank = np.empty(len(holders), np.int64)
        frequent = np.argsort(-holders, kind="stable")
        self.rank[frequent] = np.arange(len(holders))
        given, self.frequent_most = np.zeros(len(items)), np.zeros(len(holders) + 1)
        for k, t in enumerate(frequent):
            given[self.postings[t][0]] += self.postings[t][1]
            self.frequent_most[k + 1] = max(self.frequent_most[k], given[self.postings[t][0]].max())

    def terms(self, words: np.ndarray) -> np.ndarray:
        """The term number of each word, or -1."""
        if not len(self.vocabulary):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, -1)

    def bounds(self, query: np.ndarray, terms: np.ndarray, queries: int, least: float) -> np.ndarray:
        """An upper bound of the best score of each query, from pairs of query and distinct term.

        The most frequent words together give no item more than a known part of its score,
        however many of them a query has.  The other words' postings are summed by item.
        """
        frequent = int(np.searchsorted(self.frequent_most, least / 2, "right")) - 1
        rare = self.rank[terms] >= frequent
        query, terms = query[rare], terms[rare]
        count = self.ends[terms + 1] - self.ends[terms]
        posting = np.repeat(self.ends[terms + 1] - np.cumsum(count), count) + np.arange(count.sum())
        pair, entry = np.unique(np.repeat(query, count) * len(self.n_words) + self.items[posting], return_inverse=True)
        bound = np.zeros(queries)
        np.maximum.at(bound, pair // len(self.n_words), np.bincount(entry, self.weights[posting], len(pair)))
        return bound + self.frequent_most[frequent]

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items that the distinct ``terms`` give a score of ``least`` or more."""
        found = []
        # One cursor a term: [item, place, term]; they stay sorted by item.
        cursors = sorted([self.postings[t][0][0], 0, t] for t in terms)
        while cursors:
            bound = 0.0
            for pivot, (_, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    break
            else:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # The bounds of the blocks that would hold the item are tighter.
            blocks, places = 0.0, []
            for _, place, t in cursors[: pivot + 1]:
                place = bisect_left(self.postings[t][0], item, place)
                places.append(place)
                blocks += self.block_most[t][place // BLOCK] if place < len(self.postings[t][0]) else 0.0
            if blocks >= least:
                score = sum(
                    self.postings[t][1][place]
                    for (_, _, t), place in zip(cursors, places)
                    if place < len(self.postings[t][0]) and self.postings[t][0][place] == item
                )
                if score >= least:
                    found.append((item, score))
                following = item + 1
            else:  # nothing up to the end of the shortest of these blocks can reach the score
                ends = [
                    self.postings[t][0][min((p // BLOCK + 1) * BLOCK, len(self.postings[t][0])) - 1]
                    for (_, _, t), p in zip(cursors, places)
                    if p < len(self.postings[t][0])
                ]
                following = min([*ends, *(c[0] - 1 for c in cursors[pivot + 1 : pivot + 2])], default=item) + 1
                following = max(following, item + 1)
            moved = []
            for (_, _, t), place in zip(cursors[: pivot + 1], places):
                items = self.postings[t][0]
                place = bisect_left(items, following, place)
                if place < len(items):
                    moved.append([items[place], place, t])
            cursors = sorted(moved + cursors[pivot + 1 :])
        return found

