"""What each quality filter removes, in every order in which the filters can be applied.

All orders follow from how many documents fail which set of filters. These counts, one for
each set and part of the corpus, are kept as a decision diagram: each level asks about one
filter, and equal remainders are stored once. The diagram is brought into the next order by
swapping two neighbouring levels. In each order the path on which all filters pass shows what
every step removes and keeps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.components import saved

Counts = tuple[int, ...]


class Diagram:
    """Counts of failure masks; level i asks whether filter ``order[i]`` fails.

    A node is a pair of places in the next level, for passing and failing. ``totals`` holds
    the summed counts below each node; the last level has only these.
    """

    def __init__(self, masks: Mapping[int, Counts], filters: int) -> None:
        self.order = list(range(filters))
        zero = tuple(0 for _ in next(iter(masks.values())))
        ends: dict[Counts, int] = {}
        below = [ends.setdefault(masks.get(_reversed(m, filters), zero), len(ends)) for m in range(1 << filters)]
        self.levels: list[list[tuple[int, int]]] = []
        self.totals: list[list[Counts]] = [list(ends)]
        while len(below) > 1:
            nodes: dict[tuple[int, int], int] = {}
            below = [nodes.setdefault(pair, len(nodes)) for pair in zip(below[::2], below[1::2], strict=True)]
            self.levels.insert(0, list(nodes))
            self.totals.insert(0, self._sums(nodes, self.totals[0]))

    @staticmethod
    def _sums(nodes: Mapping[tuple[int, int], int], below: Sequence[Counts]) -> list[Counts]:
        return [tuple(map(sum, zip(below[a], below[b], strict=True))) for a, b in nodes]

    def swap(self, i: int) -> None:
        """Exchange levels i and i + 1. Nodes of level i keep their places, so no other
        level changes."""
        old, nodes = self.levels[i + 1], {}
        place = lambda a, b: nodes.setdefault((a, b), len(nodes))
        self.levels[i] = [(place(old[a][0], old[b][0]), place(old[a][1], old[b][1])) for a, b in self.levels[i]]
        self.levels[i + 1] = list(nodes)
        self.totals[i + 1] = self._sums(nodes, self.totals[i + 2])
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> Iterator[tuple[int, Counts, Counts]]:
        """(filter, counts kept, counts removed) along the path on which all filters pass."""
        node = 0
        for i, which in enumerate(self.order):
            node, failed = self.levels[i][node]
            yield which, self.totals[i + 1][node], self.totals[i + 1][failed]


def _reversed(mask: int, bits: int) -> int:
    return int(f"{mask:0{bits}b}"[::-1], 2)


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places i to swap with i + 1, one after another, to go through all orders of n things."""
    if n < 2:
        return
    down, inner = True, neighbour_swaps(n - 1)
    while True:
        # The last thing wanders through all others; then these take their next order.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + 1 if down else step
        down = not down


def _audit(masks: Mapping[int, Counts], names: Sequence[str]) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique fails, lost by outcome..., total over
    all orders) for every order and step."""
    diagram, found = Diagram(masks, len(names)), []
    moves = neighbour_swaps(len(names))
    while True:
        label = "".join(names[f] for f in diagram.order)
        found.extend((label, at, *step) for at, step in enumerate(diagram.steps(), 1))
        move = next(moves, None)
        if move is None:
            break
        diagram.swap(move)
    # First in an order, a filter removes all that fail it; last, those that fail nothing else.
    fails = {which: out[0] for _, at, which, _, out in found if at == 1}
    unique = {which: out[0] for _, at, which, _, out in found if at == len(names)}
    total = dict.fromkeys(fails, 0)
    for _, _, which, _, out in found:
        total[which] += out[0]
    return [(label, at, kept[0], out[0], fails[which] - out[0], unique[which], *out[1:], total[which])
            for label, at, which, kept, out in found]


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str = "part", outcomes: Sequence[str] = ()) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``filters`` and ``outcomes`` are boolean columns; a filter removes rows where it is true.
    ``filter_order`` joins the filters' names in the order applied. ``kept`` and ``removed``
    count rows after and in ``step``, ``redundant`` those that fail its filter but went before,
    ``unique_fails`` those that fail no other, ``<outcome>_lost`` the removed ones with that
    outcome. ``shapley`` sums what its filter removes over all orders.

    NULL counts as false in a boolean column; a NULL part is the empty one. Without rows the
    result is empty. n filters have n! orders, so keep them to about seven.
    """
    flag = lambda c: F.coalesce(F.col(c), F.lit(False))
    mask = sum((F.when(flag(c), F.lit(1 << i)).otherwise(0) for i, c in enumerate(filters)), F.lit(0))
    counts = rows.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), *(F.count_if(flag(c)).alias(f"n_{i}") for i, c in enumerate(outcomes)))
    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in outcomes), "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in columns)

    def steps(key: tuple, table: pa.Table) -> pa.Table:
        masks = dict(zip(table["mask"].to_pylist(), zip(*(c.to_pylist() for c in table.columns[2:]), strict=True), strict=True))
        order, step, *numbers = zip(*_audit(masks, filters), strict=True)
        return pa.table([pa.array([key[0].as_py()] * len(order)), pa.array(order), pa.array(step, pa.int32()),
                         *(pa.array(n, pa.int64()) for n in numbers)], names=["part", "filter_order", "step", *columns])

    return counts.groupBy("part").applyInArrow(steps, schema)


def text_failures(docs: DataFrame, rules: Mapping[str, str], copy: str, key: str = "doc_id", text: str = "text",
                  keep: Sequence[str] = ()) -> DataFrame:
    """(key, keep..., one boolean column per rule, ``copy``) for every document.

    ``rules`` are SQL expressions over ``text`` (a NULL is empty) and ``words``, its runs without
    ASCII white space. ``copy`` is true where a smaller key has the identical text. A NULL key
    is no smaller than any other and its text never a copy; rows that repeat the smallest key
    are no copies either.
    """
    # White space other than blanks becomes blanks first: splitting at one character is fast.
    words = F.array_remove(F.split(F.translate("text", "\t\n\x0b\x0c\r", " " * 5), " "), "")
    rows = docs.select(F.col(key).alias("__key"), *(F.col(c).alias(f"__keep_{c}") for c in keep), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("words", words).select(
        "__key", *(f"__keep_{c}" for c in keep), *(F.expr(rule).alias(name) for name, rule in rules.items()),
        F.unhex(F.sha2("text", 256)).alias("__text"))
    rows = saved(rows, "failures")
    # Joined by text and key, so that a text with very many copies is spread over all tasks.
    first = rows.groupBy("__text").agg(F.min("__key").alias("__key")).dropna().withColumn("__first", F.lit(True))
    return rows.join(first, ["__text", "__key"], "left").select(
        F.col("__key").alias(key), *(F.col(f"__keep_{c}").alias(c) for c in keep), *rules,
        (F.col("__key").isNotNull() & F.col("__first").isNull()).alias(copy))
