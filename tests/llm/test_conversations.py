"""Conversation tries and repairs against plain versions. All turns are made up for the tests."""

import hashlib
import heapq
from collections import defaultdict

import numpy as np
import pytest

from custrisk.llm import dialogue_repair, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, place string, sequence string, code string"
SPACE = " \t\n\x0b\x0c\r"


def table(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)


def made_up_turns():
    rng = np.random.default_rng(5)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Ja. ", "é?", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = []
    for conv in range(60):
        for turn in range(int(rng.integers(1, 9))):
            number = None if rng.random() < 0.03 else int(turn + (rng.random() < 0.1))
            row = (conv, number, roles[min(rng.integers(0, 12), 7) if turn else 4 * (rng.random() < 0.5)], texts[rng.integers(0, 9)])
            rows += [row] * (1 + (rng.random() < 0.1))
    # One long conversation, and a text longer than the others together.
    rows += [(77, t, "user" if t % 3 else "assistant", f"Line {t}." if t % 7 else "cut") for t in range(700)]
    return [*rows, (78, 0, "user", "long " * 100_000), (78, 1, "assistant", "Fine."), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]


def cheapest(turns, faults):
    """Edits and result by a search over all states in the order of cost, then edits."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, role[0], (*out, f"{role}:")))
        if i < len(turns):
            was, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                heapq.heappush(heap, (cost + 2 + more, audit + "R", i + 1, role[0], (*out, f"{role}:{text}")))
                if was[:1] == role[0] or (was[:1] == "s" and not last):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, was[0], (*out, f"{was}:{text}")))


def test_repair_is_the_cheapest(spark):
    rows = made_up_turns()
    found = {r["conv_id"]: r for r in dialogue_repair.repair_digests(table(spark, rows).repartition(5)).collect()}
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        role, text = role or "", text or ""
        said = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()
        conversations[conv].append(((turn is not None, turn or 0), said, role, text))
    assert set(found) == set(conversations)
    for conv, turns in conversations.items():
        turns, seen, faults = sorted(turns), set(), []
        for _, _, role, text in turns:
            end = text.rstrip(SPACE)
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit, left = cheapest([t[2:] for t in turns], faults)
        numbers = {n for (known, n), *_ in turns if known}
        row = found[conv]
        assert (row["cost"], row["audit"], row["sha256"]) == (cost, audit, hashlib.sha256(left.encode()).hexdigest())
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(faults.count(x) for x in ("blank", "duplicate", "truncated"))
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_repair_of_no_turns(spark):
    assert dialogue_repair.repair_digests(table(spark, [])).count() == 0


@pytest.mark.parametrize("range_turns", [250_000, 12])
def test_trie_holds_every_beginning(spark, monkeypatch, range_turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    rng = np.random.default_rng(6)
    talks = {i: [(["user", "assistant"][t % 2], "ab"[rng.integers(0, 2)] * int(t + 1)) for t in range(int(rng.integers(0, 7)))] for i in range(80)}
    talks |= {100 + i: [("user", "Hi"), ("assistant", None), ("user", "é" * 9)] for i in range(40)}  # copies
    talks[200] = [("user", str(t)) for t in range(500)]
    talks[201] = [*talks[200][:450], ("user", "x" * 300_000)]
    rows = [(i, t, role, text) for i, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(i, None, None, None) for i in talks] + [(None, 0, "user", "no conversation")]
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    for beginning in members:
        if beginning:
            children[beginning[:-1]].add(beginning)
    want = {}
    for b in sorted(members, key=len, reverse=True):
        leaves[b] = sum(leaves[c] for c in children[b]) or 1
        saved[b] = sum(saved[c] for c in children[b]) + (len(members[b]) - 1) * (len((b[-1][1] or "").encode()) if b else 0)
        ended = ",".join(str(i) for i in sorted(members[b]) if len(talks[i]) == len(b))
        parent = min(members[b[:-1]]) if b else None
        want[min(members[b]), len(b)] = (parent, len(members[b]), len(children[b]), leaves[b], saved[b], hashlib.sha256(ended.encode()).hexdigest())
    found = prefix_trie.trie_digests(table(spark, rows).repartition(4)).collect()
    assert len(found) == len(want)
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in found} == want


def test_trie_of_no_conversations(spark):
    assert prefix_trie.trie_digests(table(spark, [])).count() == 0
