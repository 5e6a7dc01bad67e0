"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import pairwise

from streamfit.llm.conversations import SPACE, repair_conversations

FOLLOWING = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def cheapest(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, str]:
    """Cost, audit and repaired text by a shortest-path search over whole edit sequences."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        steps = [(3, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            (role, text), extra = turns[at], 3 * (faults[at] == "truncated")
            queue_cost = (cost + 4, audit + "D", at + 1, last, out)
            heapq.heappush(queue, queue_cost)
            if faults[at] in ("", "truncated"):
                steps += [(extra, "K", at + 1, role, text)]
                steps += [(extra + 3, "R", at + 1, other, text) for other in ("user", "assistant")]
        for price, edit, to, role, text in steps:
            if (last, role[:1]) in FOLLOWING:
                heapq.heappush(queue, (cost + price, audit + edit, to, FOLLOWING[last, role[:1]], (*out, (role, text))))


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal,
            *cheapest([r[1:] for r in rows], faults))


def test_random_conversations_get_the_cheapest_repair(spark):
    rng, rows = random.Random(4), []
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Hello.", "Why?", "cut off", " \t", "", None, "Möglich! \r\n", "Ok."]
    for conv_id in [None, *range(150)]:
        for turn in range(rng.randint(1, 9)):
            row = (conv_id, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(roles[:rng.choice([2, 6])]), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(frame).collect()}
    assert got == {c: expected([r for r in rows if r[0] == c]) for c in [None, *range(150)]}


def test_a_long_conversation_is_settled_on_the_way(spark):
    turns = [(7, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(5000)]
    del turns[3001], turns[1200]
    got = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert tuple(got)[1:] == expected(turns)
    assert got.cost == 6 and got.gaps == 2


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert repair_conversations(empty).count() == 0
    known = spark.createDataFrame([("a",), ("a",), (None,)], "conv_id string")
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert sorted(map(tuple, repair_conversations(empty, known).collect()), key=str) == [("a", *nothing), (None, *nothing)]
