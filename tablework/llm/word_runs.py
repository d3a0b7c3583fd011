"""Stretches of words that repeat themselves at a constant distance ("runs").

A suffix tree of the words and one of their reversal tell how far two places agree, to the
right and to the left, in constant time. Each run holds a stretch that is smaller than all
that follow it, in one of two orders of the words (its Lyndon root). These stretches are the
candidates for periods: extended both ways, those that reach twice their length are runs.

Trees are built only for parts of a text that can hold runs: all words of a run lie in short
sequences that occur again in the same part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tablework.llm import textarrays as ta

RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


class SuffixTree:
    """Suffix tree of a sequence of whole numbers from 0 on, built from left to right
    (Ukkonen). The end of the sequence counts as smaller than every number."""

    def __init__(self, values: list[int]) -> None:
        text = [v + 1 for v in values]
        text.append(0)
        self.size, width = len(text), max(text) + 1
        # Each node's edge starts at ``first``; an inner node lies ``depth`` numbers deep.
        edges, first, depth, link, leaf = {}, [0], [0], [0], [-1]
        node = edge = length = left = made = 0
        for i, c in enumerate(text):
            left += 1
            inner = 0
            while left:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(first)
                    first.append(i)
                    depth.append(0)
                    link.append(0)
                    leaf.append(made)
                    made += 1
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    begin = first[child]
                    if leaf[child] < 0:
                        span = depth[child] - depth[node]
                        if length >= span:
                            edge += span
                            length -= span
                            node = child
                            continue
                    if text[begin + length] == c:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(first)
                    edges[key] = split
                    first += (begin, i)
                    depth += (depth[node] + length, 0)
                    link += (0, 0)
                    leaf += (-1, made)
                    made += 1
                    first[child] = begin + length
                    edges[split * width + text[begin + length]] = child
                    edges[split * width + c] = split + 1
                    if inner:
                        link[inner] = split
                    inner = split
                left -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - left + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self.child = np.fromiter(edges.values(), np.int64, len(edges))
        self.parent, self.symbol = keys // width, keys % width
        self.depth, self.leaf = np.array(depth, np.int64), np.array(leaf, np.int64)
        self.rank, meet = self._tour(self.symbol)
        self.table = [meet]
        while 1 << len(self.table) <= len(meet):
            half = 1 << (len(self.table) - 1)
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def _tour(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk the tree, children in order of ``symbol``: the rank of each suffix among all,
        and how deep each one's branch parts from the next one's."""
        order = np.lexsort((symbol, self.parent))
        parent, child = self.parent[order], self.child[order]
        bounds = np.searchsorted(parent, np.arange(len(self.depth) + 1)).tolist()
        # The stack takes the last child first, so each node's children are stored backwards.
        back = np.empty_like(child)
        starts, ends = np.array(bounds)[parent], np.array(bounds)[parent + 1]
        back[starts + ends - 1 - np.arange(len(child))] = child
        back, stack, walk = back.tolist(), [0], []
        while stack:
            node = stack.pop()
            walk.append(node)
            a, b = bounds[node], bounds[node + 1]
            if a < b:
                stack += back[a:b]
        walk = np.array(walk)
        up = np.full(len(self.depth), -1)
        later = np.ones(len(child), bool)
        later[np.unique(starts)] = False
        up[child[later]] = self.depth[parent[later]]
        # Between two leaves the walk turns once: at the parent of the last later child.
        turned = up[walk]
        at = np.flatnonzero(self.leaf[walk] >= 0)
        turn = np.maximum.accumulate(np.where(turned >= 0, np.arange(len(walk)), 0))
        suffix = self.leaf[walk[at]]
        rank = np.empty(len(suffix), np.int64)
        rank[suffix] = np.arange(len(suffix))
        return rank, turned[turn[at[1:]]].astype(np.int32)

    def backwards(self) -> np.ndarray:
        """Ranks of the suffixes if larger numbers come first; the end stays smallest."""
        return self._tour(np.where(self.symbol > 0, -self.symbol, -self.size - int(self.symbol.max()) - 1))[0]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers agree from places ``a`` and ``b`` on; the places differ."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            row = self.table[k]
            out[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return out


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix but the last, the start of the next one with a smaller rank."""
    ranks, after = rank.tolist(), [0] * len(rank)
    for i in range(len(ranks) - 2, -1, -1):
        j, own = i + 1, ranks[i]
        while ranks[j] > own:
            j = after[j]
        after[i] = j
    return np.array(after[:-1], np.int64)


def find_runs(values: list[int], least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``least`` numbers, in order."""
    n = len(values)
    if n < max(2, least):
        return np.zeros((0, 3), np.int64)
    tree, mirror = SuffixTree(values), SuffixTree(values[::-1])
    start = np.tile(np.arange(n), 2)
    # The longest Lyndon word from a place on ends where the next smaller suffix begins.
    end = np.concatenate([_next_smaller(tree.rank), _next_smaller(tree.backwards())])
    period = end - start
    right = tree.common(start, end)
    left = mirror.common(n - start, n - end)
    found = np.stack([start - left, period + left + right, period], axis=1)
    return np.unique(found[(left + right >= period) & (found[:, 1] >= least)], axis=0)


def _repeating_parts(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of texts that hold all their runs: (text, first word, end word).

    A run of period q agrees with itself q words on, over half its length at least. So each of
    its words lies in a sequence of ``least // 2`` words that occurs twice in the run. Words in
    no such sequence divide a text; the parts are divided again until nothing changes.
    """
    starts, ends, words = ta.runs(data, offsets)
    size, k = len(starts), max(1, least // 2)
    if size < least:
        return (np.zeros(0, np.int64),) * 3
    hashes = ta.word_hashes(data, starts, ends)
    grams = np.zeros(size - k + 1, np.uint64)
    for j in range(k):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[j:size - k + 1 + j]
    grams = ta.mix(grams)
    part = np.repeat(np.arange(len(words) - 1), np.diff(words))
    place = np.arange(size)
    inside = np.ones(size, bool)
    while len(place):
        # Sequences that lie in one part, without a gap.
        whole = place[place + k <= size]
        whole = whole[inside[whole + k - 1] & (part[whole] == part[whole + k - 1])]
        key = ta.mix(grams[whole] + part[whole].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        change = np.zeros(size + 1, np.int64)
        np.add.at(change, whole[again], 1)
        np.add.at(change, whole[again] + k, -1)
        now = np.cumsum(change[:-1]) > 0
        cut = np.ones(size, bool)
        cut[1:] = ~(now[1:] & now[:-1]) | (part[1:] != part[:-1])
        number = np.cumsum(cut)
        long = np.bincount(number[now], minlength=number[-1] + 1) >= least
        now &= long[number]
        if now.sum() == len(place):
            break
        inside, part, place = now, number, np.flatnonzero(now)
    if not len(place):
        return (np.zeros(0, np.int64),) * 3
    first = place[np.flatnonzero(np.diff(part[place], prepend=-1))]
    last = place[np.flatnonzero(np.diff(part[place], append=-1))] + 1
    text = np.searchsorted(words, first, side="right") - 1
    return text, first - words[text], last - words[text]


def runs_digest(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of ``collapse_runs``: its number of runs, the longest one (of equal
    ones that with the smallest start, then period; NULL without runs), and hashes of all runs
    and of the collapsed text. ``exponent_milli`` is length / period in thousandths."""
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = rows.withColumn("__best", best)
    return rows.select(key, F.size("runs").cast("long").alias("n_runs"), F.col("__best.start").alias("start"),
                       (-F.col("__best.less")).alias("length"), F.col("__best.period").alias("period"),
                       F.expr("-1000 * __best.less div __best.period").alias("exponent_milli"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """Find runs of words in whole texts and shorten each to its first repetition.

    Adds ``n_words``, ``runs``, an array of (start, length, period) by start and period, in
    words counted from 0, and ``collapsed``: the words, joined by blanks, without those that
    some run contains after its first period. A run has its smallest period q, at least
    ``least`` and 2 q words, and no neighbouring word that continues it. Words are what lies
    between ASCII white space, compared exactly. A NULL or empty text has no words, no runs
    and an empty ``collapsed``. Other columns stay; those called like the new ones are replaced.
    """
    keep = [c for c in docs.columns if c not in ("n_words", "runs", "collapsed")]
    schema = docs.select(*keep).schema.add("n_words", "long").add("runs", ArrayType(RUN)).add("collapsed", "string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))
        for batch in batches:
            for first, stop, data, offsets in ta.text_slices(batch.column(keep.index(text))):
                raw, parts = data.tobytes(), {}
                for row, a, b in zip(*(x.tolist() for x in _repeating_parts(data, offsets, least)), strict=True):
                    parts.setdefault(row, []).append((a, b))
                total, runs, kept = [], [], []
                for row in range(stop - first):
                    words = raw[offsets[row]:offsets[row + 1]].split()
                    total.append(len(words))
                    found = [np.zeros((0, 3), np.int64)]
                    for a, b in parts.get(row, ()):
                        codes: dict[bytes, int] = {}
                        here = find_runs([codes.setdefault(w, len(codes)) for w in words[a:b]], least)
                        found.append(here + (a, 0, 0))
                    table = np.concatenate(found)
                    if len(table):
                        drop = np.zeros(len(words) + 1, np.int64)
                        np.add.at(drop, table[:, 0] + table[:, 2], 1)
                        np.add.at(drop, table[:, 0] + table[:, 1], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
                    runs.append([dict(zip(RUN.names, r, strict=True)) for r in table.tolist()])
                    kept.append(b" ".join(words))
                yield ta.with_columns(batch.slice(first, stop - first), keep, {
                    "n_words": pa.array(total, pa.int64()), "runs": pa.array(runs, kind),
                    "collapsed": pa.array(kept, pa.binary()).cast(pa.string())})

    return docs.select(*keep).mapInArrow(search, schema)
