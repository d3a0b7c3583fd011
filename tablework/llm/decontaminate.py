"""Benchmark questions inside documents, also with other numbers, names and units.

Texts become templates: numbers, names and units give way to placeholders of their type.
Windows of five template words are matched by hash. Where they match, the values that the
placeholders stand for must correspond one way throughout: each value of the question has
one value in the document. A question counts as found when enough of its windows are.

Names are told by their capitals, which a copy in other letters lacks or has everywhere. So
windows with names are matched a second time with the names spelled out, whatever their case.
The first word of a sentence may be a name or not: windows with one are matched a third time
as if it were.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tablework.llm import textarrays as ta

WINDOW = 5
#: Units of measure that follow a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "mg", "g", "kg", "grams", "pounds", "ml", "l",
         "litres", "liters", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "percent", "dollars", "euros", "cents", "degrees", "watts", "volts")
FILTER_BITS = 1 << 24


def _without_case(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated texts with their case folded by Unicode's rules, and their new offsets."""
    if not (data >= 128).any():
        return ta.LOWER[data], offsets
    texts = [data[a:b].tobytes().decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
             for a, b in pairwise(offsets.tolist())]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word of concatenated texts: a hash of the word in any case, its type (0 none,
    1 number, 2 unit, 3 name) and whether it opens a sentence with a capital letter; and the
    offsets of each text's words. Marks are left out. A word is a number if it has a digit, a
    unit if it is one after a number, a name if it has a capital letter that no sentence start
    explains."""
    starts, ends, words = ta.runs(data, offsets, split_marks=True)
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    if not len(starts):
        return *none, words
    # Folding case neither joins nor splits words.
    folded, cuts = _without_case(data, offsets)
    first, last, _ = ta.runs(folded, cuts, split_marks=True)
    lead = data[starts]
    letters = ta._CLASS[lead] == 1
    stops = np.isin(data[ends - 1], np.frombuffer(b".!?:|", np.uint8)) & ~letters
    opening = np.zeros(len(starts), bool)
    opening[1:] = stops[:-1]
    opening[words[:-1][words[:-1] < len(starts)]] = True
    broken = np.concatenate([[0], np.cumsum(data == 10)])
    opening[1:] |= broken[starts[1:]] > broken[ends[:-1]]
    kept = np.concatenate([[0], np.cumsum(letters)])
    starts, ends, first, last, lead, opening = (x[letters] for x in (starts, ends, first, last, lead, opening))
    if not len(starts):
        return *none, kept[words]
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    h = ta.word_hashes(folded, first, last)
    number = digits[ends] > digits[starts]
    after_number = np.concatenate([[False], number[:-1]])
    unit = after_number & np.isin(h, _unit_hashes())
    # Folding changes the first letter of a word with a capital; beyond ASCII, its second byte too.
    second = np.minimum(starts + 1, len(data) - 1), np.minimum(first + 1, len(folded) - 1)
    capital = ((lead != folded[first]) | ((lead >= 128) & (data[second[0]] != folded[second[1]]))) & ~number & ~unit
    return h, np.select([number, unit, capital & ~opening], [1, 2, 3], 0).astype(np.uint64), capital & opening, kept[words]


def _unit_hashes() -> np.ndarray:
    ends = np.cumsum([len(u) for u in UNITS])
    return ta.word_hashes(np.frombuffer("".join(UNITS).encode(), np.uint8), np.concatenate([[0], ends[:-1]]), ends)


def _windows(frame: DataFrame, key: str, text: str, wanted: object = None) -> DataFrame:
    """All template windows of all texts: (key, hash, pos, count, opener, stands_for).

    ``opener`` marks windows that take the first word of a sentence for a name. Windows made
    of placeholders only say nothing, so they are hashed by their words: long rows of numbers
    or of capitals match only themselves.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in ta.text_slices(batch.column(1), 1 << 19):
                word, kind, opener, per_text = templates(data, offsets)
                total = np.maximum(np.diff(per_text) - WINDOW + 1, 0)
                text_row = np.repeat(np.arange(len(total)), total)
                place = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
                start, seen = per_text[text_row] + place, []
                for types in (kind, np.where(kind == 3, 0, kind), np.where(opener, 3, kind).astype(np.uint64)):
                    h, spelled, typed = (np.zeros(len(start), np.uint64) for _ in range(3))
                    for j in range(WINDOW):
                        at, factor = start + j, np.uint64(0x9E3779B97F4A7C15)
                        h = h * factor + np.where(types[at] > 0, types[at], word[at])
                        spelled = spelled * factor + word[at]
                        typed += types[at] > 0
                    h = ta.mix(np.where(typed == WINDOW, spelled, h))
                    # A window that reads the same in another form is enough once.
                    keep = np.ones(len(h), bool)
                    for other in seen:
                        keep &= h != other
                    seen.append(h)
                    if wanted is not None:
                        keep &= wanted.value[h % np.uint64(FILTER_BITS)]
                    rows, pos, at, h = text_row[keep], place[keep], start[keep], h[keep]
                    stands_for = np.where(types > 0, word, 0).astype(np.uint64).view(np.int64)
                    values = pa.FixedSizeListArray.from_arrays(
                        pa.array(stands_for[(at[:, None] + np.arange(WINDOW)).ravel()]), WINDOW).cast(pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + rows)), pa.array(h.view(np.int64)), pa.array(pos),
                         pa.array(total[rows]), pa.array(np.full(len(h), len(seen) == 3)), values],
                        names=[key, "hash", "pos", "count", "opener", "stands_for"])

    schema = frame.select(key).schema.add("hash", "long").add("pos", "long").add("count", "long").add("opener", "boolean")
    return frame.select(key, text).mapInArrow(cut, schema.add("stands_for", ArrayType(LongType())))


def find_questions(docs: DataFrame, questions: DataFrame, key: str = "doc_id", item: str = "item_id",
                   text: str = "text", share: float = 0.8) -> DataFrame:
    """Questions that documents contain: (key, item, ``share``, ``same_values``).

    At least ``share`` of the question's windows are in the document, along runs within
    which placeholders correspond. ``same_values`` tells an exact copy from one with other
    values; upper and lower case don't matter for it. Rows with equal keys are judged
    together; NULL texts, NULL keys and questions of fewer than five words are never found.
    """
    spark = docs.sparkSession
    asked = _windows(questions.where(F.col(item).isNotNull()), item, text)
    bits = np.zeros(FILTER_BITS, bool)
    # At most one row for each bit of the filter, however many questions there are.
    for r in asked.select(F.expr(f"pmod(hash, {FILTER_BITS})").alias("bit")).distinct().toLocalIterator():
        bits[r["bit"]] = True
    there = _windows(docs.where(F.col(key).isNotNull()), key, text, spark.sparkContext.broadcast(bits))
    asked = asked.select(item, "hash", F.col("pos").alias("item_pos"), "count", F.col("opener").alias("item_opener"),
                         F.col("stands_for").alias("item_value"))
    values = F.filter(F.arrays_zip("item_value", "stands_for"), lambda v: v["item_value"] != 0)
    runs = (there.drop("count").join(asked, "hash").withColumn("opener", F.col("opener") | F.col("item_opener"))
            .groupBy(key, item, "opener", (F.col("pos") - F.col("item_pos")).alias("shift"))
            .agg(F.collect_set("item_pos").alias("found"), F.max("count").alias("count"),
                 F.array_distinct(F.flatten(F.collect_set(values))).alias("values")))
    one_way = F.size(F.array_distinct(F.transform("values", lambda v: v["item_value"]))) == F.size("values")
    runs = runs.where(one_way).withColumn("same", F.forall("values", lambda v: v["item_value"] == v["stands_for"]))
    part = lambda rows: F.size(F.array_distinct(F.flatten(F.collect_list(rows)))) / F.max("count")
    # Sentence openers count only where the rest isn't enough.
    found = runs.groupBy(key, item).agg(part("found").alias("share"), part(F.when(~F.col("opener"), F.col("found"))).alias("sure"),
                                        F.min("same").alias("same"), F.min(F.when(~F.col("opener"), F.col("same"))).alias("sure_same"))
    return found.where(F.col("share") >= share).select(
        key, item, "share", F.when(F.col("sure") >= share, F.col("sure_same")).otherwise(F.col("same")).alias("same_values"))
