"""Secrets in texts, found through an inverted index of trigrams.

Every rule is a regular expression. From its parse tree follow the trigrams that any match
must contain, as alternatives of which one must be present in full. Each task indexes its
own texts by those trigrams, combines the posting lists as each rule's alternatives say,
and runs the expression on the texts left. A rule that needs no trigram runs on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablework.llm import textarrays as ta

SPAN = StructType().add("kind", "string").add("start", "integer").add("end", "integer")
#: Expressions that stand for more strings than this are treated as unknown text.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    flags: int = re.ASCII


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, flags=re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # Whole runs only, as the repetition takes all it can; the same as filtering runs by length.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

Needs = frozenset[frozenset[str]]
ANYTHING: Needs = frozenset([frozenset()])


def _simpler(needs: set[frozenset[str]]) -> Needs:
    """Leave out alternatives that ask for more than another one."""
    return frozenset(a for a in needs if not any(b < a for b in needs))


def _both(a: Needs, b: Needs) -> Needs:
    if len(a) * len(b) > MOST_STRINGS ** 2:
        return min(a, b, key=len)
    return _simpler({x | y for x in a for y in b})


def _of_strings(strings: set[str]) -> Needs:
    """One of the strings is there, so all trigrams of one of them are."""
    return _simpler({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})


def _strings(op: object, value: object) -> set[str] | None:
    """All lower-cased strings that a node can match, if they are few; None if not."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN":
        found: set[str] = set()
        for kind, x in value:
            if str(kind) == "LITERAL":
                found.add(chr(x).lower())
            elif str(kind) == "RANGE" and x[1] - x[0] < MOST_STRINGS:
                found.update(chr(c).lower() for c in range(x[0], x[1] + 1))
            else:
                return None
        return found if len(found) <= 8 else None
    if name in ("SUBPATTERN", "BRANCH"):
        parts = [value[-1]] if name == "SUBPATTERN" else value[1]
        each = [_sequence_strings(p) for p in parts]
        return set().union(*each) if all(x is not None for x in each) else None
    if name == "MAX_REPEAT" and value[1] <= 3:
        once, out = _sequence_strings(value[2]), set()
        if once is None:
            return None
        step = {""}
        for n in range(int(value[1]) + 1):
            out |= step if n >= value[0] else set()
            step = {a + b for a in step for b in once}
            if len(step) > MOST_STRINGS:
                return None
        return out
    return None


def _sequence_strings(nodes: Sequence) -> set[str] | None:
    out = {""}
    for op, value in nodes:
        more = _strings(op, value)
        if more is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def _needs(nodes: Sequence) -> Needs:
    """What a match of a sequence of parse-tree nodes must contain."""
    total, known = ANYTHING, {""}
    for op, value in nodes:
        strings, name = _strings(op, value), str(op)
        if strings is not None and len(known) * len(strings) <= MOST_STRINGS:
            known = {a + b for a in known for b in strings}
            continue
        total, known = _both(total, _of_strings(known)), strings or {""}
        if strings is None and name == "SUBPATTERN":
            total = _both(total, _needs(value[-1]))
        elif strings is None and name == "BRANCH":
            total = _both(total, _simpler(set().union(*(_needs(x) for x in value[1]))))
        elif strings is None and name == "MAX_REPEAT" and value[0] > 0:
            total = _both(total, _needs(value[2]))
    return _both(total, _of_strings(known))


def trigram_query(rule: Rule) -> Needs:
    """Alternatives of trigrams (lower case); a match holds all trigrams of one of them.
    An empty alternative means that no trigram is certain."""
    return _needs(re._parser.parse(rule.pattern, rule.flags & ~re.IGNORECASE))


def candidates(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray, queries: Sequence[Needs]) -> list[np.ndarray]:
    """For each query, the texts whose trigrams satisfy it."""
    lower = ta.LOWER[data].astype(np.int32)
    codes = (lower[:-2] << 16) | (lower[1:-1] << 8) | lower[2:] if len(lower) > 2 else np.zeros(0, np.int32)
    hits = np.flatnonzero(wanted[codes])
    texts = np.searchsorted(offsets, hits, side="right") - 1
    inside = hits + 3 <= offsets[texts + 1]
    codes, texts = codes[hits[inside]], texts[inside]
    order = np.argsort(codes, kind="stable")
    codes, texts = codes[order], texts[order]

    def posting(trigram: str) -> np.ndarray:
        code = int.from_bytes(trigram.encode(), "big")
        a, b = np.searchsorted(codes, [code, code + 1])
        return np.unique(texts[a:b])

    everything, out = np.arange(len(offsets) - 1), []
    for query in queries:
        found = [np.zeros(0, np.int64)]
        for alternative in query:
            rows = everything
            for trigram in sorted(alternative):
                rows = np.intersect1d(rows, posting(trigram), assume_unique=True) if len(rows) else rows
            found.append(rows)
        out.append(np.unique(np.concatenate(found)))
    return out


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets", rules: Sequence[Rule] = RULES,
                 keep_text: bool = False) -> DataFrame:
    """Add column ``name``: all matches as (kind, start, end), by start, then in the order
    of the rules. Positions count characters; the end is exclusive.

    Matches of one rule don't overlap; those of different rules may. A NULL or empty text
    has none. The text column stays only with ``keep_text``; a column already called
    ``name`` is replaced.
    """
    keep = [c for c in docs.columns if c != name and (keep_text or c != text)]
    rules, queries = tuple(rules), [trigram_query(r) for r in rules]
    # Trigrams with other than ASCII characters span more than three bytes; they filter nothing.
    queries = [_simpler({frozenset(t for t in a if t.isascii()) for a in q}) for q in queries]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(r.pattern, r.flags) for r in rules]
        wanted = np.zeros(1 << 24, bool)
        wanted[[int.from_bytes(t.encode(), "big") for q in queries for a in q for t in a]] = True
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
            for first, _, data, offsets in ta.text_slices(texts):
                for k, rows in enumerate(candidates(data, offsets, wanted, queries)):
                    for row in rows:
                        for m in patterns[k].finditer(texts[first + int(row)].as_py() or ""):
                            if m.end(rules[k].group) - m.start(rules[k].group) >= rules[k].least:
                                found[first + int(row)].append((m.start(), k, m.end()))
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(f)] for f in found]
            yield ta.with_columns(batch, keep, {name: pa.array(spans, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))})

    return docs.select(*keep, *([] if keep_text else [text])).mapInArrow(scan, docs.select(*keep).schema.add(name, ArrayType(SPAN)))


def spans_text(spans: str | Column, kinds: Sequence[str] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined; only those of ``kinds``, if given."""
    spans = F.col(spans) if isinstance(spans, str) else spans
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str | Column, spans: str | Column, mark: str = "[secret]") -> Column:
    """The text with each run of characters that spans cover replaced by ``mark``."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.when(new, F.concat(state["done"], between, F.lit(mark))).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    whole = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
