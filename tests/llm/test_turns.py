"""Conversation repair against a search through series of edits."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

from paysift.llm.turns import BLOCK, conversation_digests, repair_conversations

GOOD = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen = set()
    for role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        yield "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))


def searched(rows):
    """(cost, edits, repaired turns): the first complete series by cost and then by letters."""
    wrong = list(faults(rows))
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, turns = heappop(heap)
        if at == len(rows) and GOOD.fullmatch(roles):
            return cost, edits, turns
        if (at, roles) in seen or not any(GOOD.fullmatch(roles + end) for end in ("", "a", "ua")) or len(roles) > len(rows) + 3:
            continue
        seen.add((at, roles))
        for role in ("user", "assistant"):
            heappush(heap, (cost + 5, edits + "I", at, roles + role[0], turns + ((role, ""),)))
        if at < len(rows):
            (role, text), fault = rows[at], wrong[at]
            heappush(heap, (cost + 2, edits + "D", at + 1, roles, turns))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heappush(heap, (cost + more, edits + "K", at + 1, roles + (role[:1] or "-"), turns + ((role, text),)))
                for new in ("user", "assistant"):
                    heappush(heap, (cost + more + 1, edits + "R", at + 1, roles + new[0], turns + ((new, text),)))


def expected(rows):
    """The whole result for (turn, role, text) rows in order."""
    numbers = {t for t, _, _ in rows if t is not None}
    said = [(role or "", text or "") for _, role, text in rows]
    wrong = list(faults(said))
    cost, edits, turns = searched(said)
    first = [role[:1] for role, _ in said]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(wrong.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), cost, edits), turns


def test_equals_a_search(spark):
    rng = random.Random(11)
    # Invented chat turns, damaged on purpose.
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Fine. ", None, "Go on."]
    talks = {conv: sorted(((rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts))
                           for _ in range(rng.randrange(1, 3 * BLOCK))), key=lambda r: (-1 if r[0] is None else r[0], r[1] or "", r[2] or ""))
             for conv in [None, *range(60)]}
    rows = [(*r, conv, 5) for conv, talk in talks.items() for r in talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "turn long, role string, text string, conv_id long, place int").repartition(5)
    audits, repaired = repair_conversations(turns)
    want = {conv: expected(talk) for conv, talk in talks.items()}
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {conv: w[0] for conv, w in want.items()}
    got = {}
    for r in sorted(repaired.collect(), key=lambda r: r.number):
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {conv: list(w[1]) for conv, w in want.items() if w[1]}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    assert digests == {conv: sha256("\n".join(map(":".join, said)).encode()).hexdigest() for conv, said in got.items()}


def test_long_conversation_and_empty_table(spark):
    # Invented turns: one conversation holds nearly all rows, every third of them cut short.
    rows = [(1, n, "user" if n % 2 else "assistant", f"Turn {n}" + "." * (n % 3 > 0)) for n in range(1, 20001)] + [(2, 1, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits, repaired = repair_conversations(turns)
    long, short = sorted(map(tuple, audits.collect()))
    assert long[:6] == (1, 0, 0, 0, 6666, 0) and len(long[7]) == 20000 and short == (2, 0, 0, 0, 0, 0, 2, "D")
    kept = [r.role for r in repaired.orderBy("number").collect()]
    assert kept == ["user", "assistant"] * (len(kept) // 2)
    assert [df.count() for df in repair_conversations(turns.limit(0))] == [0, 0]
