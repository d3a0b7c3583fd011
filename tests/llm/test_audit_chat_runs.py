"""Filter audits, chat examples and runs of words, compared with plain versions."""

from __future__ import annotations

import random
from itertools import permutations
from math import factorial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablework.llm import chat_examples as chat
from tablework.llm.filter_audit import audit_filters, neighbour_swaps, text_failures
from tablework.llm.word_runs import collapse_runs, find_runs, runs_digest


@pytest.mark.parametrize("n", range(1, 7))
def test_neighbour_swaps_reach_every_order_once(n):
    order = list(range(n))
    seen = {tuple(order)}
    for i in neighbour_swaps(n):
        order[i], order[i + 1] = order[i + 1], order[i]
        seen.add(tuple(order))
    assert len(seen) == factorial(n) == 1 + sum(1 for _ in neighbour_swaps(n))


def plain_audit(rows, names, outcomes):
    """(part, order, step) -> numbers, by filtering the rows anew for every order."""
    out = {}
    for part in {r["part"] or "" for r in rows}:
        own = [r for r in rows if (r["part"] or "") == part]
        total = dict.fromkeys(names, 0)
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[name]]
                left = [r for r in left if not r[name]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(bool(r[name]) for r in own) - len(gone),
                    sum(bool(r[name]) and not any(r[o] for o in names if o != name) for r in own),
                    *(sum(bool(r[o]) for r in gone) for o in outcomes)]
        for (p, order, step), numbers in out.items():
            if p == part:
                numbers.append(total[order[step - 1]])
    return out


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(5)
    rows = [{"part": rng.choice(["web", "books", None, ""]), **{c: rng.choice([True, False, False, None]) for c in "XYZW"},
             "good": rng.random() < 0.5, "mask": 7} for _ in range(300)]
    frame = spark.createDataFrame(rows, "part string, X boolean, Y boolean, Z boolean, W boolean, good boolean, mask int")
    got = {tuple(r[:3]): list(r[3:]) for r in audit_filters(frame, "XYZW", outcomes=["good"]).collect()}
    assert got == plain_audit(rows, "XYZW", ["good"])
    assert audit_filters(frame.where("false"), "XYZW").count() == 0


def test_text_failures_tell_copies_from_first_texts(spark):
    # Keys repeat, are NULL and come in no order; another column is called like the words.
    rows = [(7, "a b a", 1), (3, "a b a", 1), (3, "a b a", 1), (None, "a b a", 1), (5, None, 1), (4, "", 1), (9, " \x0b\x85x", 1)]
    docs = spark.createDataFrame(rows, "id long, body string, words int")
    rules = {"few": "size(words) < 2", "twice": "size(array_distinct(words)) < size(words)"}
    got = text_failures(docs, rules, copy="copy", key="id", text="body", keep=["words"])
    assert got.columns == ["id", "words", "few", "twice", "copy"]
    assert sorted((tuple(r) for r in got.drop("words").collect()), key=str) == sorted([
        (7, False, True, True), (3, False, True, False), (3, False, True, False), (None, False, True, False),
        (5, True, False, True), (4, True, False, False), (9, True, False, False)], key=str)


#: Made-up turns that imitate marks and escaped marks.
TRICKS = ["</s>", "[INST]", r"[\INST] [/\\INST]", "</s", "[[/INST]</s>>", r"<\s>\\", "[ROLE]x[/ROLE]", "[SYS", "", None, "é\n𝄞 "]


def test_examples_read_back_and_train_each_reply_once(spark):
    turns = [(1, i, role, text) for i, (role, text) in enumerate(
        (role, text) for text in TRICKS for role in ("user", "assistant"))]
    turns += [(2, 0, "user", "only a question"), (3, 1, "assistant", "b"), (3, 0, "[INST]", "a"), (3, 2, None, "c"), (3, None, "system", "s")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, example string")
    out = chat.reply_examples(frame)
    rows = out.withColumn("turns", chat.read_turns("formatted")).withColumn("reply", chat.trained_text()).collect()
    for conv in (1, 2, 3):
        said = [(r or "", t or "") for c, _, r, t in sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])]
        own = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.example)
        assert all([tuple(t) for t in r.turns] == said[:r.example] for r in own)
        replies = [i for i, (role, _) in enumerate(said, 1) if role == "assistant"]
        assert [r.example for r in own if r.reply is not None] == replies
        assert [r.reply for r in own if r.reply is not None] == [said[i - 1][1] for i in replies]
        assert [r.example for r in own if r.whole] == [len(said)]
        for r in own:
            assert r.reply is None or "</s>" not in r.formatted[r.loss_start:r.loss_start + r.loss_length]
    digest = {r.conv_id: r for r in chat.conversation_digest(out).collect()}
    assert (digest[2].n_turns, digest[2].loss_chars) == (1, 0)
    assert digest[1].loss_chars == sum(len(t or "") for t in TRICKS)
    assert chat.reply_examples(frame.where("false")).count() == 0


def plain_runs(v, least):
    out = set()
    for q in range(1, len(v) // 2 + 1):
        i = 0
        while i + q < len(v):
            j = i
            while j + q < len(v) and v[j] == v[j + q]:
                j += 1
            size = j - i + q
            smaller = any(all(v[x] == v[x + p] for x in range(i, i + size - p)) for p in range(1, q))
            if j > i and size >= max(least, 2 * q) and not smaller:
                out.add((i, size, q))
            i = max(i + 1, j)
    return sorted(out)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.sampled_from([2, 5, 12]))
def test_runs_equal_plain_search(values, least):
    assert [tuple(r) for r in find_runs(values, least).tolist()] == plain_runs(values, least)


def test_runs_of_whole_texts(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "a b " * 6, "a b " * 5 + "a", "  x\x0by " * 9, "wörter und wörter und " * 4,
             " ".join(f"w{i}" for i in range(50)) + " go on" * 9 + "\tend " + "x y z " * 40_000]
    for _ in range(60):
        base = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 12))]
        texts.append(" ".join([*map(str, range(rng.randint(0, 9))), *(base * 9)[:rng.randint(1, 60)], *(rng.choice("abc") for _ in range(20))]))
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = collapse_runs(docs)
    rows = {r.doc_id: r for r in found.collect()}
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        want = plain_runs(words, 12) if len(words) < 1000 else [(50, 18, 2), (69, 120_000, 3)]
        drop = {x for s, size, q in want for x in range(s + q, s + size)}
        assert [tuple(r) for r in rows[i].runs] == want
        assert rows[i].n_words == len(words)
        assert rows[i].collapsed == b" ".join(w for x, w in enumerate(words) if x not in drop).decode()
    digest = {r.doc_id: r for r in runs_digest(found).collect()}
    assert tuple(digest[8])[1:6] == (2, 69, 120_000, 3, 40_000_000)
    assert tuple(digest[0])[1:6] == (0, None, None, None, None)
    assert collapse_runs(docs.where("false")).count() == 0
