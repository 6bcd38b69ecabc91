"""Conversation repair against an exhaustive search over lists of edits, on made-up turns."""

import hashlib
import random
from itertools import groupby

from promptledger.llm import conversation_repair as repair
from promptledger.llm import staging

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, repeated string"
#: Role initials that can go on to a legal conversation.
LEGAL_STARTS = {(s + "ua" * 12)[:n] for s in ("", "s") for n in range(24)}


def legal(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        kept = text.strip(" \t\n\v\f\r")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else None
        faults.append(fault or (None if kept[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return faults


def cheapest_by_search(turns):
    """(cost, audit, repaired turns) over all lists of edits with up to two insertions between turns."""
    faults = faults_of(turns)
    paths = {(0, "", ())}
    empty = [("user", ""), ("assistant", "")]

    def with_insertions(paths):
        found = set(paths)
        for _ in range(2):
            paths = {(c + 5, a + "I", (*out, new)) for c, a, out in paths for new in empty}
            found |= paths
        return {p for p in found if "".join(r[:1] for r, _ in p[2]) in LEGAL_STARTS}

    for (role, text), fault in zip(turns, faults):
        longer = set()
        for cost, audit, out in with_insertions(paths):
            longer.add((cost + 2, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                if role[:1]:
                    longer.add((cost + extra, audit + "K", (*out, (role, text))))
                for new in ("user", "assistant"):
                    longer.add((cost + 1 + extra, audit + "R", (*out, (new, text))))
        paths = {p for p in longer if "".join(r[:1] for r, _ in p[2]) in LEGAL_STARTS}
    return min(p for p in with_insertions(paths) if legal("".join(r[:1] for r, _ in p[2])))


def made_up_conversations(seed=5, count=150):
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    texts = ["Hi.", "Why?", "cut off", " \n", None, "Yes!", "so . ", "é"]
    return {
        conv: [(rng.choice([None, *range(5)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
        for conv in range(count)
    }


def ordered(turns):
    turns = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))


def test_edits_are_the_cheapest_and_first_in_order(spark):
    staging.prepare(spark)
    conversations = made_up_conversations()
    rows = [(conv, *turn, "x", "y") for conv, turns in conversations.items() for turn in turns]
    repaired = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r.conv_id: r for r in repair.summarise_repairs(repaired).collect()}
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        turns = ordered(turns)
        given = [turn[1:] for turn in turns]
        cost, audit, out = cheapest_by_search(given)
        faults = faults_of(given)
        numbers = [t for t, _, _ in turns if t is not None]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(given, given[1:])]
        want = {
            "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
        }
        assert got[conv].asDict() == {"conv_id": conv} | want, turns
    for _, rows in groupby(repaired.collect(), key=lambda r: r.conv_id):
        assert all(r.place == i for i, r in enumerate(rows, 1))


def test_short_windows_give_the_edits_of_long_ones(monkeypatch):
    rng = random.Random(1)
    for _ in range(400):
        codes = rng.choices("suaoxSUAO", weights=[1, 6, 6, 1, 3, 1, 2, 2, 1], k=rng.randint(1, 40))
        turns = [(None, i, {"s": "system", "u": "user", "a": "assistant"}.get(c.lower(), "tool"), "") for i, c in enumerate(codes)]
        edits = []
        for window in (64, 1, 5):
            monkeypatch.setattr(repair, "WINDOW", window)
            one = repair.Repair()
            rows = [row for code, turn in zip(codes, turns) for row in one.add(code, turn)]
            edits.append(rows + list(one.finish()))
        assert edits[0] == edits[1] == edits[2]


def test_long_conversations_are_released_as_they_come():
    one, released = repair.Repair(), 0
    for i in range(20_000):
        released += sum(1 for _ in one.add("ua"[i % 2] if i % 7 else "x", (None, i, "user" if i % 2 == 0 else "assistant", "")))
    assert released > 19_000


def test_no_turns_give_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair.summarise_repairs(repair.repair_conversations(nothing)).collect() == []
