"""Groups of near-copies among documents, by set sketches.

A document is the set of its word shingles. Its sketch has one register for each hash
function: the least hash of the set, taken as an exponentially distributed value and kept
only as its power of a base. Such registers can be merged by maximum, and equal ones tell
of similar sets. Documents that agree in a whole band of registers are compared: the
likelihood of their registers gives an estimate, and the full sets decide.

Large groups need no comparison of all pairs. Where many documents share a band value, the
most central ones lead and the others are compared with them, which joins most copies of one
text. What may still be missing are links between documents of different components. Two sets
that share enough must share one of their rarest shingles: if shingles are ordered by how many
of these documents hold them, the first common one comes early in both sets. Heavily edited
copies begin with shingles of their own, so hardly any pairs of them are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, ShortType

from tablework.llm import textarrays as ta
from tablework.llm.components import components, saved

REGISTERS, BAND = 80, 4
BASE, RATE, TOP = 1.02, 20.0, 3000
#: Up to this many documents of one band value are all compared with each other.
FEW = 32
#: Of more documents, so many lead.
LEADERS = 4
#: Set sizes are matched in classes that grow by this factor.
SIZES = 1.03
#: How far an estimate may fall short of a similarity that it stands for.
SLACK = 0.25
_FACTORS = np.random.default_rng(99).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and their offsets.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of fewer words
    is one shingle; a text without words has none.
    """
    starts, ends, per_text = ta.runs(data, offsets)
    h = ta.word_hashes(ta.LOWER[data], starts, ends)
    total = np.diff(per_text)
    count = np.where(total >= words, total - words + 1, np.minimum(total, 1))
    text = np.repeat(np.arange(len(total)), count)
    at = per_text[text] + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    out, end = np.zeros(len(at), np.uint64), per_text[text + 1]
    for j in range(words):
        there = at + j < end
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(there, h[np.minimum(at + j, len(h) - 1)], 1) if len(h) else out
    out = ta.mix(out)
    order = np.lexsort((out, text))
    text, out = text[order], out[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    text, out = text[new], out[new]
    return out, np.searchsorted(text, np.arange(len(total) + 1))


def set_hashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each whole set; 0 if it is empty."""
    out, some = np.zeros(len(offsets) - 1, np.uint64), offsets[1:] > offsets[:-1]
    if len(shingles):
        out[some] = np.add.reduceat(ta.mix(shingles ^ np.uint64(0x1234567)), offsets[:-1][some]) | np.uint64(1)
    return out.view(np.int64)


def registers(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of registers for each non-empty set."""
    first = offsets[:-1][offsets[1:] > offsets[:-1]]
    out = np.zeros((len(first), REGISTERS), np.int16)
    for i, factor in enumerate(_FACTORS):
        h = shingles * factor
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        least = (np.minimum.reduceat(h, first) >> np.uint64(11)).astype(np.float64) + 1
        value = -np.log1p(-least / (2.0 ** 53 + 2)) / RATE
        out[:, i] = np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, TOP)
    return out


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets, from their registers and exact sizes."""
    u = n_a / (n_a + n_b)
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    grid = np.linspace(0, 1, 101)[:, None]
    p = lambda x: -np.log1p(-np.clip(x, 1e-9, None) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = p(u - (1 - u) * grid), p(1 - u - u * grid)
    chance = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(np.maximum(1 - more - less, 1e-9))
    chance = np.where(grid <= np.minimum(u / (1 - u), (1 - u) / u) + 0.005, chance, -np.inf)
    return grid[chance.argmax(axis=0), 0]


def sketch(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """(key, n_shingles, cls, registers); ``cls`` is a hash of the whole set, 0 if empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in ta.text_slices(batch.column(1), 1 << 19):
                sets, per_text = shingle_sets(data, offsets, words)
                size = np.diff(per_text)
                values = np.zeros((len(size), REGISTERS), np.int16)
                if len(sets):
                    values[size > 0] = registers(sets, per_text)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), REGISTERS).cast(pa.list_(pa.int16()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, stop - first), pa.array(size),
                                                  pa.array(set_hashes(sets, per_text)), lists],
                                                 names=[key, "n_shingles", "cls", "registers"])

    schema = docs.select(key).schema.add("n_shingles", "long").add("cls", "long").add("registers", ArrayType(ShortType()))
    return docs.select(key, text).mapInArrow(run, schema)


def _sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """(cls, shingles) of documents with columns ``cls`` and ``text``, if that is the text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in ta.text_slices(batch.column(1), 1 << 19):
                sets, per_text = shingle_sets(data, offsets, words)
                cls = batch.column(0).slice(first, stop - first)
                lists = pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([cls, lists], names=["cls", "shingles"]).filter(
                    pa.array(cls.to_numpy() == set_hashes(sets, per_text)))

    schema = docs.select("cls").schema.add("shingles", ArrayType(LongType()))
    return docs.select("cls", text).mapInArrow(run, schema)


def _likely(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose likely similarity by registers is ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                values = [b.column(i).flatten().to_numpy().reshape(-1, REGISTERS) for i in (4, 5)]
                found = estimate(*values, b.column(2).to_numpy(), b.column(3).to_numpy())
                yield b.select(["a", "b"]).filter(pa.array(found >= least))

    return pairs.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(run, "a long, b long")


def _between_components(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may share ``percent`` of their union.

    ``members`` has the documents ``cls`` of each ``band``. No similar pair of different
    components that meets in a band is left out: of the shingles that two similar sets share,
    the rarest has so few before it, in either set, that enough can follow.
    """
    placed = members.join(roots.withColumnRenamed("node", "cls"), "cls", "left").withColumn("root", F.coalesce("root", "cls"))
    main = (placed.groupBy("band", "root").agg(F.count("*").alias("size"))
            .groupBy("band").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count("*").alias("parts")))
    # Of two components in a band, one at least isn't the band's main one.
    apart = placed.join(main.where("parts > 1"), "band").groupBy("cls", "root").agg(F.max(F.expr("root <> main")).alias("apart"))
    apart = saved(apart, "apart")
    shingles = sets.join(apart, "cls", "left_semi").select("cls", F.explode("shingles").alias("s"))
    often = shingles.groupBy("s").agg(F.count("*").alias("often")).where("often > 1")
    shared = shingles.join(often, "s").groupBy("cls").agg(F.sort_array(F.collect_list(F.struct("often", "s"))).alias("shared"))
    # Shingles that only one document has come first; they take places but match nothing.
    first = shared.join(sets.select("cls", "n"), "cls").withColumn("own", F.col("n") - F.size("shared"))
    early = F.expr(f"int(greatest(0, (100 - {percent}) * n div 100 + 1 - own))")
    first = first.select("cls", "n", "own", F.posexplode(F.slice("shared", F.lit(1), early)).alias("at", "one"))
    first = saved(first.join(apart, "cls").select("cls", "root", "apart", "n", (F.col("own") + F.col("at")).alias("at"), F.col("one.s").alias("s")), "early")

    # The nearer two sizes are, the earlier the shingle must come; so sizes are part of the key.
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(SIZES)) + 1e-9)
    fits = lambda n, at, other: (n - at) * (100 + percent) >= percent * (n + other)
    one, other = (first.select("s", *(F.col(c).alias(f"{c}_{x}") for c in ("cls", "root", "apart", "n", "at"))) for x in "ab")
    reach = F.sequence(size_class(F.col("n_a") * percent / 100) - 1, size_class(F.col("n_a") * 100 / percent) + 1)
    one = one.where("apart_a").withColumn("class", F.explode(reach))
    one = one.where(fits(F.col("n_a"), F.col("at_a"), F.pow(F.lit(SIZES), F.col("class")) - 1))
    met = one.join(other.withColumn("class", size_class(F.col("n_b"))), ["s", "class"]).where(
        (F.col("root_a") != F.col("root_b")) & fits(F.col("n_a"), F.col("at_a"), F.col("n_b")) & fits(F.col("n_b"), F.col("at_b"), F.col("n_a")))
    return saved(met.select(F.greatest("cls_a", "cls_b").alias("a"), F.least("cls_a", "cls_b").alias("b")).distinct(), "pairs")


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets share at least ``percent`` of their union, in whole numbers."""
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= percent * (F.size(a) + F.size(b) - both)


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every document.

    Documents are linked if their shingle sets share ``percent`` of their union;
    ``component_id`` is the smallest key reachable over links. The document with that key
    is ``kept``. A text without words is linked with nothing. A NULL key has a NULL
    component and is kept. Equal sets count as one from the start, so copies cost nothing.
    """
    rows = saved(sketch(docs, key, text, words), "sketches")
    classes = (rows.where(F.col(key).isNotNull() & (F.col("n_shingles") > 0)).groupBy("cls")
               .agg(F.min(key).alias("first"), F.max("n_shingles").alias("n"), F.max("registers").alias("r")))
    bands = F.array(*(F.xxhash64(F.lit(i), F.slice("r", i * BAND + 1, BAND)) for i in range(REGISTERS // BAND)))
    keyed = classes.select("cls", F.explode(bands).alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = keyed.join(shared, "band")
    central = members.groupBy("cls").agg(F.sum("members").alias("central"))
    members = saved(members.select("band", "cls").join(central, "cls"), "bands")
    chosen = members.select("cls").distinct().join(classes, "cls")
    texts = docs.select(F.col(key).alias("first"), text).join(chosen.select("first", "cls"), "first")
    # Rows may repeat, and several texts may have one key.
    sets = saved(_sets(texts, text, words).dropDuplicates(["cls"]).join(chosen.select("cls", "n", "r"), "cls"), "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        full = (pairs.join(sets.select(F.col("cls").alias("a"), F.col("shingles").alias("s_a")), "a")
                .join(sets.select(F.col("cls").alias("b"), F.col("shingles").alias("s_b")), "b"))
        return saved(full.where(similar(F.col("s_a"), F.col("s_b"), percent)).select("a", "b"), "links")

    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    order = Window.partitionBy("band").orderBy(F.desc("central"), "cls")
    leaders = (members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FEW).join(sizes, "band")
               .where((F.col("size") <= FEW) | (F.col("rank") <= LEADERS)).select("band", F.col("cls").alias("leader")))
    pairs = members.join(leaders, "band").where("cls <> leader").select(
        F.greatest("cls", "leader").alias("a"), F.least("cls", "leader").alias("b")).distinct()
    known, other = (sets.select(F.col("cls").alias(x), F.col("n").alias(f"n_{x}"), F.col("r").alias(f"r_{x}")) for x in "ab")
    links = linked(saved(_likely(pairs.join(known, "a").join(other, "b"), percent / 100 - SLACK), "pairs"))
    roots = components(links, "a", "b")
    many = members.join(sizes.where(F.col("size") > FEW), "band").select("band", "cls")
    more = linked(_between_components(many, roots, sets, percent))
    if not more.isEmpty():
        roots = components(links.union(more), "a", "b")
    named = (classes.select("cls", "first").join(roots.withColumnRenamed("node", "cls"), "cls", "left")
             .withColumn("root", F.coalesce("root", "cls")))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(least, "root").select("cls", "component_id")
    alone = F.col("n_shingles") == 0
    return (rows.select(key, "n_shingles", "cls").join(named, "cls", "left")
            .select(key, "n_shingles", F.when(alone | F.col(key).isNull(), F.col(key)).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
