"""Broken conversations, repaired by the cheapest edits.

A sound conversation is an optional system message, then pairs of a user and an assistant message.  While one
is read it is in one of four states, by the message last kept: none, system, user or assistant.  Every row
takes a state to a state at some cost, so the cheapest repair is a shortest path.  Hirschberg's method
finds it without a table of all costs: one vector of four costs from the front and one from the back meet
in the middle, the best crossing there splits the problem, and both halves are solved alike.

Long conversations are cut into blocks.  A block's sixteen costs, from each state to each, make it a single step
of a shorter conversation, whose crossings are the blocks' ends.  So blocks are solved apart from each other,
and no task holds a whole conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglift.llm.places import stored, with_places
from loglift.llm.text import ROW_KEY, with_row_key

START, SYSTEM, USER, ASSISTANT = range(4)
#: The message that is expected in each state, and the state after it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
DELETE, INSERT, REROLE, UNENDED = 4, 3, 3, 3
#: What it takes to end in each state: a user message lacks its answer, a system message the whole talk.
LAST_INSERTS = ["", "II", "I", ""]
BLANKS = " \t\n\v\f\r"
FAULTS = ["blank", "duplicate", "truncated"]
#: Rows, or blocks, that are solved together.
BLOCK = 512

#: For each entry state, ``(exit state, cost, order)`` of the ways through a row or block; of equal costs the least order wins.
Step = list[list[tuple[int, int, int]]]


def _ways(initial: str, fault: str | None) -> list[dict[int, tuple[int, str]]]:
    """For each entry state, the cheapest edits of one row that lead to each exit state."""
    found: list[dict[int, tuple[int, str]]] = []
    for entry in range(4):
        ways: dict[int, tuple[int, str]] = {}
        state, inserts = entry, ""
        while len(inserts) <= 2:
            spent, needed = INSERT * len(inserts), NEXT[state]
            ends = [(spent + DELETE, inserts + "D", state)]
            if fault not in FAULTS[:2]:
                unended = UNENDED if fault == "truncated" else 0
                ends.append((spent + REROLE + unended, inserts + "R", needed))
                kept = INITIALS.get(initial)
                if kept == needed or (kept == SYSTEM and state == START):
                    ends.append((spent + unended, inserts + "K", kept))
            for cost, edits, end in ends:
                ways[end] = min(ways.get(end, (cost, edits)), (cost, edits))
            state, inserts = needed, inserts + "I"
        found.append(ways)
    return found


#: Every kind of row: a role's initial (a blank for any other) and its fault.
KINDS = [(initial, fault) for initial in "sua " for fault in [None, *FAULTS]]
WAYS = [_ways(*kind) for kind in KINDS]
#: No row's edits begin with those of another, so strings of edits compare row by row.
EDITS = sorted({edits for ways in WAYS for from_entry in ways for _, edits in from_entry.values()})
STEPS: list[Step] = [[[(end, cost, EDITS.index(edits)) for end, (cost, edits) in ways.items()] for ways in kind]
                     for kind in WAYS]

Vector = dict[int, tuple[int, int]]


def forward(steps: list[Step], entry: int) -> Vector:
    """Cost of each state after ``steps`` from ``entry``, and the order of the cheapest edits that lead there."""
    vector: Vector = {entry: (0, 0)}
    for step in steps:
        best: dict[int, tuple[int, int, int]] = {}
        for state, (cost, order) in vector.items():
            for end, more, edits in step[state]:
                way = (cost + more, order, edits)
                if end not in best or way < best[end]:
                    best[end] = way
        ranks = {way[1:]: rank for rank, way in enumerate(sorted(best.values(), key=lambda way: way[1:]))}
        vector = {end: (way[0], ranks[way[1:]]) for end, way in best.items()}
    return vector


def backward(steps: list[Step], ends: dict[int, int]) -> dict[int, int]:
    """Least cost from each state before ``steps`` to the ``ends``, which cost what they say."""
    for step in reversed(steps):
        costs = {state: [more + ends[end] for end, more, _ in step[state] if end in ends] for state in range(4)}
        ends = {state: min(found) for state, found in costs.items() if found}
    return ends


def crossings(steps: list[Step], entry: int, ends: dict[int, int]) -> list[int]:
    """The state after each step on the cheapest way from ``entry`` to the ``ends``; of equal ways the least edits."""
    half = len(steps) // 2
    if not half:
        return [min((cost + ends[end], order, end) for end, cost, order in steps[0][entry] if end in ends)[2]]
    front, back = forward(steps[:half], entry), backward(steps[half:], ends)
    middle = min((cost + back[state], order, state) for state, (cost, order) in front.items() if state in back)[2]
    return crossings(steps[:half], entry, {middle: 0}) + crossings(steps[half:], middle, ends)


def _read(step) -> Step:
    """A step as it is stored: the number of a row's kind, or entry, exit, cost and order of each way through a block."""
    if len(step) == 1:
        return STEPS[step[0]]
    ways: Step = [[] for _ in range(4)]
    for at in range(0, len(step), 4):
        ways[step[at]].append(tuple(step[at + 1:at + 4]))
    return ways


def _as_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["step"] = [[int(value) for entry in range(4)
                          for end, (cost, order) in forward([_read(s) for s in steps], entry).items()
                          for value in (entry, end, cost, order)] for steps in batch["steps"]]
        yield batch.drop(columns="steps")


def _solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        states = []
        for steps, entry, end in zip(batch["steps"], batch["entry"], batch["end"]):
            goal = {state: INSERT * len(rest) for state, rest in enumerate(LAST_INSERTS)} if end < 0 else {int(end): 0}
            states.append([int(entry), *crossings([_read(s) for s in steps], int(entry), goal)])
        yield pd.DataFrame({"part": batch["part"], "block": batch["block"], "states": states})


def _crossed(steps: DataFrame) -> DataFrame:
    """``steps`` (part, place, total, step) as (part, place, entry, end): the states that each lies between."""
    blocks = stored(steps.groupBy("part", (F.col("place") / BLOCK).cast("long").alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "step"))).alias("steps"))
        .withColumn("steps", F.col("steps.step")), "blocks")
    part = steps.schema["part"].dataType.simpleString()
    whole = blocks.where(F.col("total") <= BLOCK).select("*", F.lit(START).alias("entry"), F.lit(-1).alias("end"))
    if not blocks.where(F.col("total") > BLOCK).isEmpty():
        cut = blocks.where(F.col("total") > BLOCK)
        above = _crossed(cut.select("part", "block", "total", "steps").mapInPandas(
            _as_steps, f"part {part}, block long, total long, step array<int>")
            .select("part", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), "step"))
        last = F.col("block") == F.ceil(F.col("total") / BLOCK) - 1
        whole = whole.unionByName(
            cut.join(above.withColumnRenamed("place", "block"), ["part", "block"])
            .withColumn("end", F.when(last, F.lit(-1)).otherwise(F.col("end"))))
    solved = whole.select("part", "block", "steps", "entry", "end").mapInPandas(
        _solved, f"part {part}, block long, states array<int>")
    ways = F.arrays_zip(F.slice("states", F.lit(1), F.size("states") - 1).alias("entry"),
                        F.slice("states", F.lit(2), F.size("states") - 1).alias("end"))
    return (solved.select("part", "block", F.posexplode(ways).alias("at", "way"))
            .select("part", (F.col("block") * BLOCK + F.col("at")).alias("place"), "way.entry", "way.end"))


def _edits(kind: int, entry: int, end: int, last: bool) -> list[tuple[str, str | None]]:
    """A row's edits with the role that each of them gives, None where it gives none."""
    out, state = [], entry
    for edit in WAYS[kind][entry][end][1] + (LAST_INSERTS[end] if last else ""):
        given = edit in "IR"
        out.append((edit, ROLES[NEXT[state]] if given else None))
        state = NEXT[state] if given else end if edit == "K" else state
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (conv_id, turn, role, text) a sound one.

    Rows are taken by turn (NULL first, equal turns in stored order).  A row is blank without any but white
    space, duplicate if its role and text came before, truncated if its text does not end a sentence.  Kept rows cost
    nothing, a new role 3, an inserted message without text 3, a deleted row 4, and a truncated row that stays 3 more; blank and
    duplicate rows always go.  Of equally cheap repairs the one whose letters (D, I, K, R) sort first is taken.

    Returns one row per edit: ``conv_id``, ``place`` (of the row in its conversation, from 0), ``step`` (order of the edits
    at that row), ``edit``, ``turn``, ``fault``, ``role`` and ``text`` as they were, ``new_role`` and ``new_text`` as they are now (NULL for a
    deleted row).  Inserted messages have no turn, fault, role or text of their own.  NULL roles and texts count as empty;
    a NULL ``conv_id`` is a conversation.  No rows give no rows.  ``turns`` is a table as read, filtered at most: rows that
    were repeated since share a place in their file, so write such a table first.
    """
    keyed = with_row_key(turns.select("conv_id", "turn", "role", "text"))
    path = keyed.metadataColumn("_metadata")["file_path"]
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    tail = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    rows = keyed.select(F.struct("conv_id").alias("part"), "turn", ROW_KEY, path.alias("path"), F.substring(role, 1, 1).alias("initial"), tail.alias("tail"),
                        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("content"))
    placed = stored(with_places(rows, "part", ["turn", "path", ROW_KEY]).drop("path"), "turns")
    first = placed.groupBy("part", "content").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = (F.when(F.col("tail") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("tail").isin(".", "!", "?"), "truncated"))
    faults = placed.join(first, ["part", "content"], "left").withColumn("fault", fault)
    known = F.when(F.col("initial").isin(*INITIALS), F.col("initial")).otherwise(" ")
    kind = F.lit(0)
    for number, (initial, name) in enumerate(KINDS):
        kind = F.when((known == initial) & F.col("fault").eqNullSafe(F.lit(name)), number).otherwise(kind)
    rows = stored(faults.select("part", "place", "total", "turn", ROW_KEY, "fault", kind.alias("kind")), "turns")
    crossed = _crossed(rows.select("part", "place", "total", F.array("kind").alias("step")))

    @F.pandas_udf("array<struct<edit: string, new_role: string>>")
    def edits(kind: pd.Series, entry: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([[{"edit": e, "new_role": r} for e, r in _edits(*way)] for way in zip(kind, entry, end, last)])

    # The states come from Python, so Spark cannot tell how many there are; they are not for a broadcast.
    steps = (rows.join(crossed.hint("merge"), ["part", "place"])
             .select(ROW_KEY, "place", "fault", edits("kind", "entry", "end", F.col("place") == F.col("total") - 1).alias("edits"))
             .select(ROW_KEY, "place", "fault", F.posexplode("edits").alias("step", "way")))
    own, gone = F.col("way.edit") != "I", F.col("way.edit") == "D"
    return keyed.join(steps, ROW_KEY).select(
        "conv_id", "place", "step", "way.edit", *[F.when(own, F.col(c)).alias(c) for c in ("turn", "fault")],
        F.when(own, role).alias("role"), F.when(own, text).alias("text"),
        F.when(~gone, F.coalesce("way.new_role", role)).alias("new_role"),
        F.when(~gone, F.when(own, text).otherwise("")).alias("new_text"))


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up conversations whose edits arrive in order, one after the other."""
    names = ["part", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    key = None

    def closed() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return (key, gaps, *[faults[f] for f in FAULTS], illegal, cost, "".join(audit), digest.hexdigest())

    for batch in batches:
        done = []
        for part, edit, turn, fault, role, new_role, new_text in batch.itertuples(index=False):
            if key is None or part != key:
                if key is not None:
                    done.append(closed())
                key, turns, faults, illegal, cost, audit = part, None, dict.fromkeys(FAULTS, 0), 0, 0, []
                digest, before, begun = hashlib.sha256(), None, False
            audit.append(edit)
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit != "I":
                initial = role[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if fault:
                    faults[fault] += 1
                    cost += UNENDED if fault == "truncated" and edit != "D" else 0
                if not pd.isna(turn):
                    turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
            if edit != "D":
                digest.update(("\n" * begun + f"{new_role}:{new_text}").encode())
                begun = True
        yield pd.DataFrame(done, columns=names)
    if key is not None:
        yield pd.DataFrame([closed()], columns=names)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns``: what was wrong with it and what its repair takes.

    Returns ``conv_id``, ``gaps`` (missing turns between the first and the last), rows by fault (``blank``, ``duplicate``, ``truncated``),
    ``illegal`` (neighbours whose roles cannot follow each other), ``cost``, ``audit`` (the edits' letters in order) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines).  The digest needs a conversation's texts in order, so
    they pass through one task, one after the other; none are kept.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = (repair_conversations(turns).withColumn("part", F.to_json(F.struct("conv_id")))
               .repartition("part").sortWithinPartitions("part", "place", "step"))
    totals = ordered.select("part", "edit", F.col("turn").cast("long").alias("turn"), "fault", "role", "new_role", "new_text").mapInPandas(
        _totals, "part string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
    return totals.select(F.from_json("part", f"conv_id {kind}")["conv_id"].alias("conv_id"), *totals.columns[1:])
