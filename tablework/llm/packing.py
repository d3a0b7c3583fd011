"""Packing tokenised documents into training sequences of fixed length.

Documents are cut at multiples of the sequence length. Packing the pieces needs only the
histogram of their lengths: lengths are placed longest first, each into the shortest
sequences so far, and whole classes of equal sequences are handled at once. The resulting patterns are few; a piece finds its place by its rank among those of its length.
"""

from __future__ import annotations

import bisect
import os
import string
import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm import textarrays as ta
from tablework.operators.intervals import rank_within_groups
from tablework.session import new_scratch_dir

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, ids binary"
#: Bytes of text that a task tokenises at once, and of ids that it gathers before it passes them on.
TEXT_BYTES, ID_BYTES = 1 << 19, 1 << 22
#: Bytes of words and ids that a task remembers, then starts anew. Longer words are forgotten at once.
KNOWN_BYTES, LONG = 1 << 26, 100
#: What Python needs for a remembered word, besides its letters and ids.
_EACH = 150
_MARKS = frozenset(string.punctuation)


class WordIds:
    """Token ids of texts, word by word.

    The tokenizer lower-cases texts and never joins characters across ASCII white space, so
    each word is tokenised once and remembered. Words of letters only are one unit for the
    tokenizer and end in a token of their own kind; many of them share one call. Marks that
    follow such a word are a unit of their own.
    """

    def __init__(self, tokenizer: object) -> None:
        self.tokenizer, self.known, self.held = tokenizer, {}, 0
        vocabulary = tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, new: set[str]) -> None:
        cut = ((w, w.rstrip(string.punctuation)) for w in new if w[-1:] in _MARKS)
        ends = [(w, stem, w[len(stem):]) for w, stem in cut if _letters(stem)]
        stems = new.difference([w for w, _, _ in ends])
        stems = stems.union([s for _, s, _ in ends], {m for _, _, m in ends}).difference(self.known)
        plain = [w for w in stems if _letters(w)]
        groups = [plain[i:i + 500] for i in range(0, len(plain), 500)]
        for group, code in zip(groups, self._encode([" ".join(g) for g in groups]), strict=True):
            raw, at = code.tobytes(), 0
            for word, end in zip(group, ((np.flatnonzero(self.last[code]) + 1) * 4).tolist(), strict=True):
                self.known[word], at = raw[at:end], end
        other = list(stems.difference(plain))
        self.known.update(zip(other, (c.tobytes() for c in self._encode(other)), strict=True))
        self.known.update((w, self.known[stem] + self.known[marks]) for w, stem, marks in ends)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(c.ids, "<u4") for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def of(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text. All words of ``texts`` are held at a time."""
        split = [_words(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if new and self.held > KNOWN_BYTES:
            self.known, self.held, new = {}, 0, set().union(*split)
        before = len(self.known)
        if new:
            self._learn(new)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))
        # Texts without spaces are words too; they hardly ever come again.
        for word in [w for w in new if len(w) > LONG]:
            del self.known[word]
        self.held += (len(self.known) - before) * _EACH


def _letters(word: str) -> bool:
    """Whether a word has letters only, also once it is composed and lower-cased."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


def _words(text: str | None) -> list[str]:
    lower = (text or "").encode("utf-8", "replace")
    # Special tokens such as <|name|> are told apart by case.
    lower = (lower if b"<|" in lower else lower.lower()).decode()
    return lower.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def cut_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", length: int = 4096,
                  end_id: int = 2) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut it at multiples of ``length``.

    One row per piece, with the other columns of ``docs``: ``start`` (ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` and ``ids``, the token ids as little-endian
    32-bit numbers. A NULL or empty text has one piece, the end id.
    """
    new = [column.split(" ") for column in PIECES.split(", ")]
    keep = [c for c in docs.columns if c != text and c not in dict(new)]
    last = np.array([end_id], "<u4").tobytes()

    def rows_of(batch: pa.RecordBatch, pieces: list[tuple]) -> pa.RecordBatch:
        row, *numbers = np.array([p[:-1] for p in pieces], np.int64).reshape(-1, len(new)).T
        columns = [*numbers, pa.array([p[-1] for p in pieces], pa.binary())]
        return ta.with_columns(batch.take(pa.array(row)), keep, {name: c for (name, _), c in zip(new, columns, strict=True)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs one task per core, so the tokenizer needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        words = WordIds(Tokenizer.from_file(tokenizer_file))
        for batch in batches:
            pieces, held = [], 0
            texts = batch.column(batch.schema.get_field_index(text))
            for first, stop, _, _ in ta.text_slices(texts, TEXT_BYTES):
                for row, ids in enumerate(words.of(texts.slice(first, stop - first).to_pylist()), first):
                    ids += last
                    total = len(ids) // 4
                    for a in range(0, total, length):
                        part = ids[4 * a:4 * (a + length)]
                        pieces.append((row, a, len(part) // 4, zlib.crc32(part), total, part))
                        held += len(part)
                        if held >= ID_BYTES:
                            yield rows_of(batch, pieces)
                            pieces, held = [], 0
            yield rows_of(batch, pieces)

    schema = docs.select(*keep).schema
    for name, kind in new:
        schema = schema.add(name, kind)
    return docs.select(*keep, text).mapInArrow(cut, schema)


@dataclass
class Slots:
    """Places for pieces: those of ``length`` with ranks from ``rank`` on go to sequences
    from ``sequence`` on, one each ``every`` ranks, at ``offset``."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def packing_patterns(counts: dict[int, int], most: int) -> Slots:
    """Pack ``counts[length]`` pieces of each length into sequences of at most ``most``.

    Longest first, a length goes to the class of the shortest sequences. What doesn't fit there opens new sequences, each with as many equal pieces
    as it can hold.
    """
    room: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = {}
    sizes: list[int] = []

    def put(left: int, count: int, pieces: tuple[tuple[int, int], ...]) -> None:
        if left not in room:
            room[left] = []
            bisect.insort(sizes, left)
        room[left].append((count, pieces))

    for length in sorted(counts, reverse=True):
        rest = counts[length]
        while rest:
            if sizes and sizes[-1] >= length:
                left = sizes[-1]
                count, pieces = room[left].pop()
                if not room[left]:
                    del room[left], sizes[-1]
                each = min(left // length, max(1, rest // count))
                used = min(count, rest // each)
                if used < count:
                    put(left, count - used, pieces)
            else:
                each = min(most // length, rest)
                used, left, pieces = rest // each, most, ()
            put(left - each * length, used, (*pieces, (length, each)))
            rest -= used * each

    found, first, ranks = [], 0, dict.fromkeys(counts, 0)
    for left in sizes:
        for count, pieces in room[left]:
            offset = 0
            for length, each in pieces:
                for _ in range(each):
                    found.append((length, ranks[length], first, offset))
                    ranks[length] += count
                    offset += length
            first += count
    table = np.array(sorted(found), np.int64).reshape(-1, 4)
    return Slots((table[:, 0] << 44) + table[:, 1], table[:, 2] - table[:, 1], table[:, 3])


def pack(pieces: DataFrame, order: list[str], length: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length``.

    Every piece gets a place of its own; sequences hold at most ``length`` tokens, without
    gaps from 0 on. The columns ``order`` tell pieces apart. The pieces are written to the
    shared scratch folder first, so that documents are tokenised once. Only ``order`` is
    sorted; the other columns, such as the ids, join the places afterwards.
    """
    spark = pieces.sparkSession
    path = new_scratch_dir(spark, "pieces")
    pieces = pieces.drop("sequence_id", "offset").withColumn("__piece", F.monotonically_increasing_id())
    pieces.write.parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shared = spark.sparkContext.broadcast(packing_patterns(counts, length))
    ranked = rank_within_groups(pieces.select(*dict.fromkeys(["__piece", "length", *order])), ["length"], order,
                                name="__rank", kind="long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = shared.value
        for batch in batches:
            lengths, ranks = (batch.column(i).to_numpy() for i in (1, 2))
            at = np.searchsorted(slots.key, (lengths << 44) + ranks - 1, side="right") - 1
            yield ta.with_columns(batch, ["__piece"], {"sequence_id": slots.sequence[at] + ranks - 1,
                                                       "offset": slots.offset[at]})

    placed = ranked.select("__piece", "length", "__rank").mapInArrow(place, "__piece long, sequence_id long, offset long")
    return pieces.join(placed, "__piece").drop("__piece")


def padding(packed: DataFrame, length: int = 4096) -> DataFrame:
    """One row: sequences, tokens, and the share of padding when all are filled to ``length``."""
    total = packed.agg(F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens"))
    return total.withColumn("padding", 1 - F.col("tokens") / (F.col("sequences") * length))
