"""Repairs the structure of chats whose turns were lost, blanked, repeated, cut off or mislabelled.

A chat should be a system turn or none, then pairs of user and assistant turns.  A Viterbi search finds
the cheapest edits that make it so: turns are kept (free), given the other role (2), deleted (3) or
inserted without text (2), and each turn that breaks off and stays adds 1.  Blank and repeated turns must
be deleted.

The search runs backwards: the cost of the rest of a chat, for each state it can be in.  All turns of all
chats stand in one order, cut into chunks of equal size, so a chat of any length is spread over tasks.
What comes behind a chunk isn't known to it, but up to a constant only a few cost vectors can occur there.
The chunk is run from each of them on speculation.  Mostly the vectors at its start then differ only by a
constant, and it needs nothing from later chunks; the same goes for a chunk in which a chat ends.  Fix-up
passes join the others with the chunks behind them, twice as many in every pass, until all are settled.
The states in which chunks begin are found in the same way from the front, and the edits are read off
along the stitched costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.llm.storage import materialise
from rebound.operators.ordering import row_positions

#: Turns in a chunk.
CHUNK = 1 << 16
WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, RENAME, BROKEN_OFF = 3, 2, 2, 1
#: States of a chat: nothing yet, then after a turn of each role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Where a kept turn leads, by state and the initial of its role.
KEEP = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Where an inserted or renamed turn leads, and its role.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A chat may end with an assistant turn or without any; otherwise turns are inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Kinds of turns: the role's initial, or x if it has none of the three roles, with ~ if the turn breaks
#: off; - must be deleted.
KINDS = [initial + end for initial in "suax" for end in ("", "~")] + ["-"]


@lru_cache(maxsize=None)
def costs_before(after: tuple[int, ...], kind: str) -> tuple[int, ...]:
    """The cost vector before a turn, given the one behind it."""
    if kind == "-":
        used = [DELETE + cost for cost in after]
    else:
        stays = BROKEN_OFF * kind.endswith("~")
        used = [min(DELETE + after[s], RENAME + stays + after[NEXT[s]]) for s in range(4)]
        for (state, initial), there in KEEP.items():
            if initial == kind[0]:
                used[state] = min(used[state], stays + after[there])
    return tuple(min(used[s], INSERT + used[NEXT[s]], 2 * INSERT + used[NEXT[NEXT[s]]]) for s in range(4))


@lru_cache(maxsize=None)
def edits_at(after: tuple[int, ...], kind: str, state: int) -> tuple[str, tuple[str, ...], int]:
    """The edits made at a turn, the roles of the turns that stand there then, and the state behind it.

    Edits are named by initials: delete, insert, keep, rename.  Among equally cheap ones, that with the
    first initial in the alphabet is taken.
    """
    edits, roles = "", ()
    while True:
        cost = costs_before(after, kind)
        if DELETE + after[state] == cost[state]:
            return edits + "D", roles, state
        if INSERT + cost[NEXT[state]] == cost[state]:
            state = NEXT[state]
            edits, roles = edits + "I", roles + (ROLES[state],)
            continue
        stays, there = BROKEN_OFF * kind.endswith("~"), KEEP.get((state, kind[0]))
        if there is not None and stays + after[there] == cost[state]:
            return edits + "K", roles + ("",), there
        return edits + "R", roles + (ROLES[NEXT[state]],), NEXT[state]


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(cost - min(costs) for cost in costs)


def _vectors() -> list[tuple[int, ...]]:
    """All cost vectors that can occur, up to a constant."""
    found = [AT_END]
    for vector in found:
        found += {_relative(costs_before(vector, kind)) for kind in KINDS} - set(found)
    return found


VECTORS = _vectors()
BEFORE = {kind: [VECTORS.index(_relative(costs_before(v, kind))) for v in VECTORS] for kind in KINDS}


def _chats(rows: pd.DataFrame) -> list[tuple[int, int]]:
    """Where the part of each chat starts and ends in a chunk's rows."""
    chats = rows["chat"].to_numpy()
    starts = [0, *((chats[1:] != chats[:-1]).nonzero()[0] + 1).tolist()]
    return list(zip(starts, starts[1:] + [len(rows)]))


def _vectors_behind(kinds: list[str], end: int) -> list[int]:
    """The cost vector behind each turn, given the one behind the last."""
    found = [end]
    for kind in reversed(kinds[1:]):
        found.append(BEFORE[kind][found[-1]])
    return found[::-1]


def _trace(kinds: list[str], end: int, state: int) -> tuple[list[tuple[str, tuple[str, ...]]], int]:
    """The edits and roles at each turn of a chat's part, and the state behind it."""
    found = []
    for kind, after in zip(kinds, _vectors_behind(kinds, end)):
        edits, roles, state = edits_at(VECTORS[after], kind, state)
        found.append((edits, roles))
    return found, state


def _fronts(rows: pd.DataFrame) -> pd.DataFrame:
    """For a chunk: its first and last chat, and the vector at its start for each one at its end."""
    rows = rows.sort_values("position")
    chats, kinds = _chats(rows), rows["kind"].tolist()
    vectors = range(len(VECTORS)) if len(chats) == 1 else [VECTORS.index(AT_END)] * len(VECTORS)
    for kind in reversed(kinds[: chats[0][1]]):
        vectors = [BEFORE[kind][v] for v in vectors]
    return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "first": rows["chat"].iat[0], "last": rows["chat"].iat[-1], "leads": [list(vectors)]})


def _backs(rows: pd.DataFrame) -> pd.DataFrame:
    """For a chunk with a known vector at its end: the state behind it for each one before it."""
    rows = rows.sort_values("position")
    start, end = _chats(rows)[-1]
    kinds, after = rows["kind"].tolist()[start:end], int(rows["after"].iat[0])
    states = [_trace(kinds, after, state)[1] for state in (range(4) if start == 0 else [NOTHING])]
    return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "leads": [states if start == 0 else states * 4]})


def _edits(rows: pd.DataFrame) -> pd.DataFrame:
    """The edits at all turns of a chunk, whose vector behind it and state before it are known."""
    rows = rows.sort_values("position")
    chats, kinds, found = _chats(rows), rows["kind"].tolist(), []
    for start, end in chats:
        ends_here = end < len(rows) or not rows["goes_on"].iat[0]
        after = VECTORS.index(AT_END) if ends_here else int(rows["after"].iat[0])
        edits, state = _trace(kinds[start:end], after, int(rows["state"].iat[0]) if start == 0 else NOTHING)
        edits = [(e + "D" * (copies - 1), roles) for (e, roles), copies in zip(edits, rows["copies"].iloc[start:end])]
        while ends_here and AT_END[state]:
            state = NEXT[state]
            edits[-1] = (edits[-1][0] + "I", edits[-1][1] + (ROLES[state],))
        found += edits
    found = {"edits": [e for e, _ in found], "roles": [list(r) for _, r in found]}
    return pd.DataFrame({"row": rows["row"].to_numpy(), "position": rows["position"].to_numpy(), **found})


def _settle(links: DataFrame, step: int) -> DataFrame:
    """What holds at each ``chunk``, where ``leads`` lists it for all that can hold ``step`` chunks away."""
    links = materialise(links, "chunk-links")
    while not links.where(F.array_min("leads") < F.array_max("leads")).isEmpty():
        further = links.select((F.col("chunk") - step).alias("chunk"), F.col("leads").alias("further"))
        joined = F.transform(F.coalesce("further", F.sequence(F.lit(0), F.size("leads") - 1)), lambda x: F.get("leads", x))
        links = materialise(links.join(further, "chunk", "left").select("chunk", joined.alias("leads")), "chunk-links")
        step *= 2
    return links.select("chunk", F.get("leads", F.lit(0)).alias("settled"))


def _linked(chunks: DataFrame, step: int, otherwise: int) -> DataFrame:
    """``leads`` of the neighbour ``step`` away if a chat goes on there; else the same known value for all."""
    here, there = ("last", "first") if step > 0 else ("first", "last")
    neighbour = chunks.select((F.col("chunk") - step).alias("chunk"), F.col(there).alias("chat"), F.col("leads").alias("next"))
    known = F.transform("leads", lambda _: F.lit(otherwise))
    goes_on = F.coalesce(F.col(here) == F.col("chat"), F.lit(False))
    return chunks.join(neighbour, "chunk", "left").select("chunk", F.when(goes_on, F.col("next")).otherwise(known).alias("leads"), goes_on.alias("goes_on"))


def _ordered(turns: DataFrame) -> DataFrame:
    """Different turns without their texts, in one order over all chats: what the search needs to know."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    light = turns.select(
        "row",
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("chat"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("at"),
        "role",
        F.md5(F.col("text").cast("binary")).alias("digest"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
    )
    same = light.groupBy("chat", "at", "role", "digest").agg(F.min("row").alias("row"), F.first("fault").alias("fault"), F.count("*").alias("copies"))
    again = same.groupBy("chat", "role", "digest").agg(F.min("at").alias("earliest"), F.count("*").alias("times"))
    again = materialise(again.where("times > 1").drop("times"), "repeated-turns")
    same = same.join(again, ["chat", "role", "digest"], "left")
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("at") > F.col("earliest"), "duplicate").otherwise(F.col("fault"))
    initial = F.left("role", F.lit(1))
    kind = F.when(fault.isin("blank", "duplicate"), "-").otherwise(
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), F.when(fault == "truncated", "~").otherwise(""))
    )
    rows = same.select("row", "chat", "at", "role", "digest", "copies", fault.alias("fault"), kind.alias("kind"))
    placed = row_positions(rows, ["chat", "at", "role", "digest"])
    return materialise(placed.withColumn("chunk", F.floor((F.col("position") - 1) / CHUNK)).drop("at", "role", "digest"), "ordered-turns")


def find_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair every chat, one row per different turn.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as empty, and
    null turn numbers come first.  ``position`` orders the turns of a chat.  ``copies`` equal turns with one
    number are one row.  ``fault`` is ``blank``, ``duplicate`` (an earlier turn is the same), ``truncated``
    (the text doesn't end with a full stop, exclamation or question mark) or null.  ``edits`` are initials:
    keep, rename or delete the turn, delete its copies, insert a turn beside it.  ``roles``
    has one entry for each turn that stands there then, in the order of the edits: null for the turn's own.
    """
    text = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
    turns = turns.select("conv_id", "turn", text("role"), text("text"), F.monotonically_increasing_id().alias("row"))
    turns = materialise(turns, "chat-turns")
    ordered = _ordered(turns)
    by_chunk = ordered.select("chunk", "position", "chat", "kind", "row", "copies")
    fronts = by_chunk.groupBy("chunk").applyInPandas(_fronts, "chunk long, first string, last string, leads array<int>")
    fronts = materialise(fronts, "chunk-fronts")
    linked = _linked(fronts, 1, VECTORS.index(AT_END))
    after = _settle(linked.select("chunk", "leads"), 1).withColumnRenamed("settled", "after").join(linked.select("chunk", "goes_on"), "chunk")
    by_chunk = by_chunk.join(materialise(after, "chunk-costs"), "chunk")
    backs = by_chunk.groupBy("chunk").applyInPandas(_backs, "chunk long, leads array<int>")
    backs = materialise(backs.join(fronts.drop("leads"), "chunk"), "chunk-backs")
    state = _settle(_linked(backs, -1, NOTHING).select("chunk", "leads"), -1).withColumnRenamed("settled", "state")
    edits = by_chunk.join(state, "chunk").groupBy("chunk").applyInPandas(_edits, "row long, position long, edits string, roles array<string>")
    own = F.transform("roles", lambda role: F.when(role != "", role))
    edits = edits.join(ordered.select("row", "copies", "fault"), "row").withColumn("roles", own)
    return turns.join(edits, "row").drop("row")


def repaired_chats(repairs: DataFrame) -> DataFrame:
    """The turns of the repaired chats: ``conv_id``, ``role`` and ``text``, in order of ``position`` and ``place``."""
    stays = F.translate("edits", "D", "")
    turns = repairs.select("conv_id", "position", "text", F.col("role").alias("own"), stays.alias("stays"), F.posexplode("roles").alias("place", "role"))
    inserted = F.substring("stays", F.col("place") + 1, F.lit(1)) == "I"
    return turns.select("conv_id", "position", "place", F.coalesce("role", "own").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))


class _Summary:
    """Figures of one chat, whose turns are added in order."""

    def __init__(self, chat: str | None):
        self.chat, self.digest, self.audit = chat, hashlib.sha256(), []
        self.turns, self.first, self.last, self.initial = 0, None, None, None
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = self.length = 0

    def add(self, row) -> None:
        if row.turn is not None and row.turn != self.last:
            self.first, self.last, self.turns = self.first or row.turn, row.turn, self.turns + 1
        repeats = row.copies - 1
        self.blank += row.copies * (row.fault == "blank")
        self.duplicate += 0 if row.fault == "blank" else repeats + (row.fault == "duplicate")
        self.truncated += row.fault == "truncated"
        initial = row.role[:1]
        self.illegal += repeats + (self.initial is not None and self.initial + initial not in ("su", "ua", "au"))
        self.initial = initial
        stays = row.edits.replace("D", "")
        self.cost += DELETE * (len(row.edits) - len(stays)) + INSERT * stays.count("I") + RENAME * stays.count("R")
        self.cost += BROKEN_OFF * (row.fault == "truncated" and stays.strip("I") != "")
        self.audit.append(row.edits)
        for edit, role in zip(stays, row.roles):
            text = "" if edit == "I" else row.text
            self.digest.update(f"{self.length and chr(10) or ''}{row.role if role is None else role}:{text}".encode())
            self.length += 1

    def result(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        counts = (gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost)
        return self.chat, *map(int, counts), "".join(self.audit), self.digest.hexdigest()


FIGURES = {**dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "long"), "audit": "string", "repaired_sha256": "string"}


def describe_repairs(repairs: DataFrame) -> DataFrame:
    """One row per chat: its faults, the cost of its repair, all edits and a digest of the result.

    ``gaps`` are turn numbers missing between the first and the last, ``illegal`` counts neighbours whose
    roles can't follow each other.  The digest is over ``role:text`` of the repaired turns, one a line.  A
    digest can only be made in order, so a chat's turns pass one task, a batch at a time.
    """
    kind = repairs.schema["conv_id"].dataType

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat = None
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if chat is None or row.conv_id != chat.chat:
                    found += [chat.result()] if chat else []
                    chat = _Summary(row.conv_id)
                chat.add(row)
            if found:
                yield pd.DataFrame(found, columns=["conv_id", *FIGURES])
        if chat:
            yield pd.DataFrame([chat.result()], columns=["conv_id", *FIGURES])

    ids = [F.col(name).cast("string").alias(name) for name in ("conv_id", "turn")]
    rows = repairs.select(*ids, "role", "text", "position", "copies", "fault", "edits", "roles")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    described = rows.mapInPandas(run, ", ".join(["conv_id string", *(f"{name} {type}" for name, type in FIGURES.items())]))
    return described.withColumn("conv_id", F.col("conv_id").cast(kind))
