"""Chat repairs against a search over all ways to edit each chat."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from rebound.llm import chat_repair

TURNS = "conv_id long, turn int, role string, text string, position string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def _expected(rows: list[tuple]) -> tuple:
    """Faults, cost, edits and digest of one chat, by uniform-cost search."""
    rows = [(t, r or "", x or "") for _, t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    counts = [max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated"))]
    counts.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))

    paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(paths)
        if i == len(rows) and last in ("", "a"):
            return (*counts, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in FOLLOWS[last].replace("s", ""):
            heapq.heappush(paths, (cost + 2, edits + "I", i, role, (*out, f"{FULL[role]}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(paths, (cost + 3, edits + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                stays = cost + (faults[i] == "truncated")
                for to in FOLLOWS[last]:
                    if role[:1] == to:
                        heapq.heappush(paths, (stays, edits + "K", i + 1, to, (*out, f"{role}:{text}")))
                    elif to in FULL:
                        heapq.heappush(paths, (stays + 2, edits + "R", i + 1, to, (*out, f"{FULL[to]}:{text}")))


@pytest.fixture(scope="module")
def chats() -> list[tuple]:
    """Made-up chats with every fault, long ones of one role among them."""
    rng = random.Random(13)
    rows = []
    for chat in range(40):
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No", "Why? \n", " \t", "", None, f"Text {turn}!", f"Text {turn}"])
            rows += [(chat, rng.choice([turn, turn, turn, None]), role, text)] * rng.choice([1, 1, 1, 3])
    rows += [(100, i, "user", f"{i}.") for i in range(41)] + [(101, i, "system", f"{i}.") for i in range(40)]
    return rows + [(102, i, "assistant", "same.") for i in range(30)] + [(None, 1, "user", "Hello."), (None, 2, "user", "é")]


@pytest.mark.parametrize("chunk", [1, 4, 1 << 16])
def test_repairs_match_a_full_search(spark, monkeypatch, chats, chunk):
    monkeypatch.setattr(chat_repair, "CHUNK", chunk)
    by_chat = defaultdict(list)
    for row in chats:
        by_chat[row[0]].append(row)
    rows = spark.createDataFrame([(*row, "x") for row in chats], TURNS)
    repairs = chat_repair.find_repairs(rows)
    found = {r[0]: tuple(r)[1:] for r in chat_repair.describe_repairs(repairs).collect()}
    assert found == {chat: _expected(turns) for chat, turns in by_chat.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "Still there?"), (1, 3, "bot", "Yes."), (2, 0, "system", "Be kind."), (3, 5, "user", "")]
    repairs = chat_repair.find_repairs(spark.createDataFrame([(*r, "x") for r in rows], TURNS))
    found = chat_repair.repaired_chats(repairs).orderBy("conv_id", "position", "place").collect()
    turns = [(r["conv_id"], r["role"], r["text"]) for r in found]
    assert turns == [(1, "user", "Hi."), (1, "assistant", ""), (1, "user", "Still there?"), (1, "assistant", "Yes.")]


def test_no_turns(spark):
    repairs = chat_repair.find_repairs(spark.createDataFrame([], TURNS))
    assert chat_repair.describe_repairs(repairs).collect() == [] == chat_repair.repaired_chats(repairs).collect()
