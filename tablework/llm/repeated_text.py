"""Removal of passages that occur more than once in a corpus, by merging sorted suffixes.

A byte goes if a string of ``span`` bytes over it also starts elsewhere. Sorting the
suffixes at every byte would cost hundreds of times the text, so only those at anchors are
sorted. The anchor of a window of ``span`` bytes is the place inside it where the next 64
bytes have the least hash; equal windows have equal anchors. Windows with one anchor
overlap and form one stretch of text, read to the right of the anchor as a suffix and to
its left as context.

1. Anchors whose 64 bytes occur once in the corpus can't be in a repeated window.
2. Each batch of documents sorts its other suffixes into runs, stored as front-coded
   strings: the length of the prefix shared with the one before, and the rest.
3. Runs are exchanged by anchor and merged by loser trees that remember common prefixes
   and never compare them again.
4. In merged order, shared prefixes and equal left contexts show which windows repeat.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.llm import textarrays as ta
from tablework.llm.components import saved

GRAM = 64
_B = np.uint64(0x9E3779B97F4A7C15)


def anchors(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, first window, last window, hash) of all anchors of concatenated texts.

    Positions are offsets into ``data``; texts shorter than ``span`` have no anchors.
    """
    none = tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    if len(data) < span:
        return none
    h, power, size = ta._BYTE_VALUES[data], int(_B), 1
    while size < GRAM:
        h = h[:-size] * np.uint64(power) + h[size:]
        power, size = power * power % (1 << 64), size * 2
    h = ta.mix(h)
    least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    wide, size = span - GRAM + 1, 1
    while size * 2 <= wide:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    least = np.minimum(least[:len(least) - (wide - size)], least[wide - size:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lengths = np.diff(offsets)
    count = np.maximum(lengths - span + 1, 0)
    text = np.repeat(np.arange(len(lengths)), count)
    if not len(text):
        return none
    start = offsets[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = place[start]
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(start)]]) - 1
    return text[first], place[first], start[first], start[last], h[place[first]]


def common(a: bytes, b: bytes, at: int) -> int:
    """Length of the common prefix of two strings that agree up to ``at``."""
    most = min(len(a), len(b))
    while at < most and a[at:at + 32] == b[at:at + 32]:
        at += 32
    while at < most and a[at] == b[at]:
        at += 1
    return min(at, most)


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as shared prefix lengths and rests."""
    shared, rests, before = [], [], b""
    for s in strings:
        n = common(before, s, 0)
        shared.append(n)
        rests.append(s[n:])
        before = s
    return shared, rests


def merge_runs(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded sorted runs: (run, place in it, prefix shared with the one before).

    A loser tree over the runs. Every waiting string knows its common prefix with the last
    string put out. The longer one is the smaller string; only equal lengths call for a
    comparison, which starts behind the common prefix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    text, place, prefix = [b""] * size, [0] * size, [0] * size
    for i, (_, rests) in enumerate(runs):
        text[i] = rests[0] if rests else None
    for i in range(len(runs), size):
        text[i] = None
    tree = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows its common prefix with the winner."""
        x, y = text[a], text[b]
        if x is None or y is None:
            return (a, b) if y is None else (b, a)
        if prefix[a] != prefix[b]:
            return (a, b) if prefix[a] > prefix[b] else (b, a)
        n = common(x, y, prefix[a])
        if n == len(x) or n < len(y) and x[n] < y[n]:
            prefix[b] = n
            return a, b
        prefix[a] = n
        return b, a

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], tree[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1]
    while text[top] is not None:
        yield top, place[top], prefix[top]
        shared, rests = runs[top]
        place[top] += 1
        if place[top] < len(rests):
            prefix[top] = shared[place[top]]
            text[top] = text[top][:prefix[top]] + rests[place[top]]
        else:
            text[top] = None
        node = (top + size) // 2
        while node:
            top, tree[node] = play(top, tree[node])
            node //= 2


def repeated_windows(shared: np.ndarray, right: np.ndarray, left: Sequence[bytes], span: int) -> np.ndarray:
    """For sorted suffixes, which windows occur in more than one: [suffix, bytes to the left].

    ``shared`` is the common prefix with the suffix before, ``right`` the suffix length.
    A window with l bytes left of the anchor repeats if another suffix has the same l
    bytes there and the first ``span - l`` bytes in common.
    """
    lengths = np.array([len(x) for x in left])
    ends, data = np.cumsum(lengths), np.frombuffer(b"".join(left), np.uint8)
    out, context = np.zeros((len(left), int(lengths.max(initial=0)) + 1), bool), np.zeros(len(left), np.uint64)
    for l in range(out.shape[1]):
        if l:
            on = lengths >= l
            context[on] = context[on] * _B + ta._BYTE_VALUES[data[ends[on] - l]]
        rows = np.flatnonzero((lengths >= l) & (right >= span - l))
        group = np.cumsum(shared < span - l)[rows].astype(np.uint64)
        key = ta.mix(context[rows] + group * np.uint64(0xBF58476D1CE4E5B9))
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(rows), bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        out[rows[twice], l] = True
    return out


def _merge_group(table: pa.Table, span: int) -> pa.Table:
    """Spans (row, start, end) of repeated windows among the runs of one group of anchors."""
    runs = [pickle.loads(zlib.decompress(r.as_py())) for r in table["run"]]
    merged = list(merge_runs([(r["shared"], r["rests"]) for r in runs]))
    out: list[tuple[int, int, int]] = []
    # Suffixes with different anchor bytes have no window in common, so blocks end there.
    cuts = [i for i, m in enumerate(merged) if m[2] < GRAM] + [len(merged)]
    a = 0
    for b, after in zip(cuts[1:], [*cuts[2:], None], strict=True):
        if after is not None and after - a <= 50_000:
            continue
        part = merged[a:b]
        right = np.array([runs[r]["right"][i] for r, i, _ in part])
        twice = repeated_windows(np.array([n for _, _, n in part]), right, [runs[r]["left"][i] for r, i, _ in part], span)
        for j in np.flatnonzero(twice.any(axis=1)):
            run, i, _ = part[j]
            row, anchor = runs[run]["row"][i], runs[run]["anchor"][i]
            found = np.flatnonzero(twice[j])
            for piece in np.split(found, np.flatnonzero(np.diff(found) > 1) + 1):
                out.append((row, anchor - int(piece[-1]), anchor - int(piece[0]) + span))
        a = b
    columns = np.array(out, np.int64).reshape(-1, 3).T
    return pa.table({"row": columns[0], "start": columns[1], "end": columns[2]})


def repeated_spans(rows: DataFrame, span: int = 200, group_suffixes: int = 20_000) -> DataFrame:
    """(row, start, end) of byte ranges made of strings of ``span`` bytes that start more
    than once; ranges of a row may overlap. ``rows`` has ``row``, equal only for rows of
    equal text, and ``text``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in ta.text_slices(batch.column(1), 1 << 18):
                text, _, _, _, h = anchors(data, offsets, span)
                nth = np.arange(len(text)) - np.searchsorted(text, text)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + text)), pa.array(nth.astype(np.int32)),
                                                  pa.array(h.view(np.int64))], names=["row", "nth", "h"])

    found = rows.mapInArrow(find, "row long, nth int, h long")
    often = found.groupBy("h").agg(F.count("*").alias("n")).where("n > 1").select("h")
    chosen = found.join(often, "h").groupBy("row").agg(F.collect_set("nth").alias("chosen"), F.count("*").alias("n"))
    chosen = saved(chosen, "anchors")
    total = chosen.agg(F.sum("n")).first()[0] or 0
    groups = int(total // group_suffixes) + 1

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(), batch.column(2)
            for first, stop, data, offsets in ta.text_slices(batch.column(1), 1 << 22):
                text, at, low, high, h = anchors(data, offsets, span)
                begin = np.searchsorted(text, np.arange(stop - first))
                keep = np.concatenate([begin[i] + np.sort(wanted[first + i].values.to_numpy()) for i in range(stop - first)])
                text, at, low, high, h = (x[keep] for x in (text, at, low, high, h))
                raw, own = data.tobytes(), offsets[text]
                row = ids[first + text]
                stretches: dict[bytes, list[int]] = {}
                for i, (a, b) in enumerate(zip(low.tolist(), (high + span).tolist(), strict=True)):
                    stretches.setdefault(raw[a:b], []).append(i)
                twice = np.array([i for same in stretches.values() if len(same) > 1 for i in same], np.int64)
                yield _spans(row[twice], (low - own)[twice], (high - own)[twice] + span)
                single = np.array([same[0] for same in stretches.values()], np.int64)
                group = (h[single] % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                for part in np.split(single[order], np.flatnonzero(np.diff(group[order])) + 1):
                    if len(part):
                        part = sorted(part.tolist(), key=lambda i: raw[at[i]:high[i] + span])
                        shared, rests = front_code([raw[at[i]:high[i] + span] for i in part])
                        run = {"shared": shared, "rests": rests, "left": [raw[low[i]:at[i]] for i in part],
                               "right": [int(high[i] + span - at[i]) for i in part],
                               "row": row[part].tolist(), "anchor": (at - own)[part].tolist()}
                        yield _run(int(h[part[0]] % np.uint64(groups)), zlib.compress(pickle.dumps(run), 1))

    kinds = "row long, start long, end long, group int, run binary"
    made = saved(rows.join(chosen.select("row", "chosen"), "row").select("row", "text", "chosen")
                 .mapInArrow(sort, kinds), "runs")
    merged = made.where("run is not null").select("group", "run").groupBy("group").applyInArrow(
        lambda table: _merge_group(table, span), "row long, start long, end long")
    return made.where("run is null").select("row", "start", "end").union(merged)


def _spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    n = len(row)
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(start), pa.array(end), pa.nulls(n, pa.int32()),
                                       pa.nulls(n, pa.binary())], names=["row", "start", "end", "group", "run"])


def _run(group: int, run: bytes) -> pa.RecordBatch:
    none = pa.nulls(1, pa.int64())
    return pa.RecordBatch.from_arrays([none, none, none, pa.array([group], pa.int32()), pa.array([run], pa.binary())],
                                      names=["row", "start", "end", "group", "run"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = 200) -> DataFrame:
    """(key, ``kept`` bytes, ``n_bytes``, ``n_removed``, ``n_spans``) for every document.

    Every byte under a string of ``span`` bytes that also starts elsewhere is removed, the
    first occurrence too; all is judged on the texts as given. ``kept`` may end inside a
    character, hence is binary. A NULL text is empty. Rows with equal key and text have
    equal results, and are copies of each other.
    """
    rows = docs.select(F.xxhash64(key, text).alias("row"), F.col(key), F.coalesce(text, F.lit("")).alias("text"))
    spans = (repeated_spans(rows.select("row", "text"), span).groupBy("row")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept, sizes = [], []
            for value, ranges in zip(b.column(1), b.column(2), strict=True):
                raw = value.as_py().encode("utf-8", "surrogatepass")
                parts, at, end, removed, n = [], 0, -1, 0, 0
                for a, z in sorted((r["start"], r["end"]) for r in ranges.as_py() or ()):
                    if a > end:
                        parts.append(raw[at:a])
                        n, removed, at, end = n + 1, removed + z - a, z, z
                    elif z > end:
                        removed, at, end = removed + z - end, z, z
                kept.append(b"".join([*parts, raw[at:]]))
                sizes.append((len(raw), removed, n))
            sizes = np.array(sizes, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(kept, pa.binary()), *map(pa.array, sizes)],
                                             names=[key, "kept", "n_bytes", "n_removed", "n_spans"])

    schema: StructType = docs.select(key).schema.add("kept", "binary").add("n_bytes", "long")
    return (rows.join(spans, "row", "left").select(key, "text", "spans")
            .mapInArrow(cut, schema.add("n_removed", "long").add("n_spans", "long")))
