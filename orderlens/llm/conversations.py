"""Repairing the order of roles in conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, and ends with the assistant. What has been read of a
conversation puts it into one of four states, so costs up to a turn and from a
turn on are vectors of four numbers. The cheapest repair is found by halving:
costs from the front meet costs from the back in the middle, the state to pass
through there is chosen, and both halves are solved alike. No table of all
turns and states is kept.

A conversation may hold any share of all turns. It is cut into pieces of
bounded size, each piece is summed up by the costs between the states at its
ends, and the same halving over pieces settles the states between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

PIECE_TURNS = 4096
PIECE_CHARS = 2**20
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
# What has to follow the last turn from each state.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
WHITE = "concat(' ', char(9), char(10), char(11), char(12), char(13))"

# From a state to another over one turn or more: the cost, and its place among the edits from the same state.
Step = tuple[int, int]
Table = dict[tuple[int, int], Step]


def edits(code: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits between any two states over one turn, of equal ones the first in ASCII order.

    ``code`` is the turn's role initial, ``x`` for any other role, in upper case
    if the turn is truncated, or ``-`` for a turn that must go. Edits are letters:
    any inserted turns, then Delete, Keep or Rerole.
    """
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for inserted in range(3):
            spent = INSERT * inserted
            options = [(state, spent + DELETE, "D")]
            if code != "-":
                spent += TRUNCATED if code.isupper() else 0
                options += [(NEXT.get((state, code.lower())), spent, "K")]
                options += [(NEXT.get((state, role)), spent + REROLE, "R") for role in "ua"]
            for end, cost, edit in options:
                if end is not None:
                    new = (cost, "I" * inserted + edit)
                    found[start, end] = min(found.get((start, end), new), new)
            state = USER if state != USER else ASSISTANT
    return found


EDITS = {code: edits(code) for code in "suaxSUAX-"}
ORDER = {e: i for i, e in enumerate(sorted({e for table in EDITS.values() for _, e in table.values()}))}
TABLES: dict[str, Table] = {code: {ends: (cost, ORDER[e]) for ends, (cost, e) in table.items()} for code, table in EDITS.items()}


def forward(tables: Sequence[Table], start: int) -> dict[int, Step]:
    """Per state that can be reached from ``start``: the least cost, and the place of its edits in ASCII order.

    Edits over the same turns never begin with one another, so the order of
    the edits so far decides, and after it that of the last step.
    """
    reached = {start: (0, 0)}
    for table in tables:
        ways: dict[int, tuple[int, int, int]] = {}
        for (one, other), (cost, place) in table.items():
            if one in reached:
                way = (reached[one][0] + cost, reached[one][1], place)
                ways[other] = min(ways.get(other, way), way)
        in_order = sorted(ways, key=lambda state: ways[state][1:])
        reached = {state: (ways[state][0], place) for place, state in enumerate(in_order)}
    return reached


def backward(tables: Sequence[Table], end: int) -> dict[int, int]:
    """The least cost from each state to ``end``."""
    costs = {end: 0}
    for table in reversed(tables):
        before: dict[int, int] = {}
        for (one, other), (cost, _) in table.items():
            if other in costs:
                before[one] = min(before.get(one, cost + costs[other]), cost + costs[other])
        costs = before
    return costs


def states(tables: Sequence[Table], start: int, end: int) -> list[int]:
    """The state after each table on the cheapest way from ``start`` to ``end``, of equal ways the first in ASCII order."""
    if len(tables) < 2:
        return [end] * len(tables)
    half = len(tables) // 2
    front, back = forward(tables[:half], start), backward(tables[half:], end)
    middle = min((cost + back[state], place, state) for state, (cost, place) in front.items() if state in back)[2]
    return states(tables[:half], start, middle) + states(tables[half:], middle, end)


def last_state(reached: dict[int, Step]) -> int:
    """Where to stop, given what :func:`forward` found and what each state still needs."""
    return min((cost + INSERT * len(ENDINGS[state]), place, state) for state, (cost, place) in reached.items())[2]


@lru_cache(maxsize=4096)
def audit(codes: str, start: int, end: int | None) -> tuple[int, str]:
    """The cheapest edits of turns with these ``codes`` and their cost; without ``end``, the conversation ends here."""
    tables = [TABLES[c] for c in codes]
    stop = last_state(forward(tables, start)) if end is None else end
    way = [start, *states(tables, start, stop)]
    steps = [EDITS[c][ends] for c, ends in zip(codes, zip(way, way[1:], strict=False), strict=True)]
    ending = ENDINGS[stop] if end is None else ""
    return sum(cost for cost, _ in steps) + INSERT * len(ending), "".join(e for _, e in steps) + ending


def edited(marks: str, state: int, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits ``marks`` leave, from ``state`` on."""
    for mark in marks:
        role, text = ("", "") if mark == "I" else next(turns)
        if mark == "D":
            continue
        if mark != "K":
            role = "assistant" if state == USER else "user"
        state = NEXT[state, role[0]]
        yield role, text


def marked_turns(turns: DataFrame) -> DataFrame:
    """Equal turns of a conversation as one row with their number ``n``, and what is wrong with the first of them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    keyed = turns.select(F.struct("conv_id").alias("conv"), F.struct("turn").alias("place"), role, text)
    keys = ["conv", "place", "role", "digest"]
    equal = keyed.withColumn("digest", F.sha2("text", 256)).groupBy(keys).agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("n"))
    first = equal.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    end = F.right(F.expr(f"trim(TRAILING {WHITE} FROM text)"), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return equal.join(first, keys, "left").select("conv.conv_id", "place.turn", "role", "digest", "text", "n", fault.alias("fault"))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted turns in pieces of one conversation each; ``steps`` sums up those that may go on in another piece."""
    part, number, held, chars, opened = TaskContext.get().partitionId(), 0, [], 0, False

    def piece(whole: bool) -> dict:
        codes = []
        for _, role, _, fault in held:
            initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
            codes.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault == "truncated" else initial)
        tables, places = [TABLES[c] for c in codes], [turn for turn, *_ in held if turn is not None]
        steps = [] if whole else [[p, q, *step] for p in range(4) for q, step in forward(tables, p).items()]
        roles = [role[:1] for _, role, _, _ in held]
        stay = [(role, text) for (_, role, text, _), c in zip(held, codes, strict=True) if c != "-"]
        return {
            "part": part,
            "number": number,
            "codes": "".join(codes),
            "steps": [x for step in steps for x in step],
            "first_turn": min(places, default=None),
            "last_turn": max(places, default=None),
            "turns": len(set(places)),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
            "ends": [roles[0], roles[-1]],
            **{fault: sum(f == fault for *_, f in held) for fault in ("blank", "duplicate", "truncated")},
            "roles": [role for role, _ in stay],
            "texts": [text for _, text in stay],
        }

    current, out, first = None, [], True
    for batch in batches:
        for conv, turn, role, text, n, fault in zip(*(batch[c] for c in ("conv_id", "turn", "role", "text", "n", "fault")), strict=True):
            conv, turn = (None if pd.isna(x) else x for x in (conv, turn))
            for copy in range(n):
                if held and (conv != current or len(held) >= PIECE_TURNS or chars >= PIECE_CHARS):
                    # The first conversation of a partition may begin in the one before it.
                    out.append({"conv_id": current, **piece(conv != current and not first and not opened)})
                    opened, first = conv == current, first and conv == current
                    number, held, chars = number + 1, [], 0
                    if len(out) >= 256:
                        yield pd.DataFrame(out)
                        out = []
                current = conv
                held.append((turn, role, text, fault if copy == 0 or fault == "blank" else "duplicate"))
                chars += len(text)
    if held:
        out.append({"conv_id": current, **piece(False)})
    if out:
        yield pd.DataFrame(out)


def _crossings(pieces: pd.DataFrame) -> pd.DataFrame:
    """The states between the pieces of one conversation; the last one has no state to end in."""
    pieces = pieces.sort_values(["part", "number"])
    tables = []
    for steps in pieces["steps"]:
        rows = zip(*(iter(steps.tolist()),) * 4, strict=True)
        tables.append({(p, q): (cost, place) for p, q, cost, place in rows})
    way = states(tables, START, last_state(forward(tables, START)))
    ends = pd.array([*way[:-1], None], dtype="Int32")
    return pieces[["part", "number"]].assign(enter=[START, *way[:-1]], leave=ends)


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        costs, marks, roles, texts = [], [], [], []
        columns = (batch[c] for c in ("codes", "enter", "leave", "roles", "texts"))
        for codes, enter, leave, old_roles, old_texts in zip(*columns, strict=True):
            start = START if pd.isna(enter) else int(enter)
            cost, found = audit(codes, start, None if pd.isna(leave) else int(leave))
            stay = iter(zip(old_roles, old_texts, strict=True))
            turns = list(edited(found, start, (("", "") if c == "-" else next(stay) for c in codes)))
            costs.append(cost)
            marks.append(found)
            roles.append([role for role, _ in turns])
            texts.append([text for _, text in turns])
        yield batch.drop(columns=["codes", "enter", "leave"]).assign(cost=costs, audit=marks, roles=roles, texts=texts)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Conversations with their roles in order, in pieces sorted by (part, number) within each conv_id.

    ``turns`` has conv_id, turn, role and text. A turn is blank without a sign
    other than white space, a duplicate if its role and text came earlier, or
    truncated if it does not end in a full stop, exclamation or question mark;
    the first of these counts. Blank turns and duplicates go. Others stay, get
    another role, or go, and empty turns are inserted where that is cheapest.

    Each piece has the repaired ``roles`` and ``texts``, its edits as letters
    (``audit``), their ``cost``, and what was found: blank, duplicate and
    truncated turns, illegal neighbours, and first_turn, last_turn and the
    number of distinct turns.

    Turns are read by turn number, missing ones first; equal numbers by role and
    a hash of the text. Null roles and texts count as one space, null conv_id is
    a conversation of its own, repeated rows are duplicates, and other columns
    are not read. An empty table gives an empty result.
    """
    keys = ["conv_id", "turn", "role", "digest"]
    placed = marked_turns(turns).repartitionByRange(*keys).sortWithinPartitions(*keys)
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = "first_turn long, last_turn long, turns long, illegal long, ends array<string>, blank long, duplicate long, truncated long"
    content = f"{counts}, roles array<string>, texts array<string>"
    placed = placed.withColumn("turn", F.col("turn").cast("long")).drop("digest")
    pieces = placed.mapInPandas(_pieces, f"conv_id {kind}, part int, number long, codes string, steps array<long>, {content}")
    pieces = cut_lineage(pieces, "conversation-pieces")
    # A row for every few thousand turns of a conversation, without texts.
    open_ends = pieces.where(F.size("steps") > 0).select(F.struct("conv_id").alias("conv"), "part", "number", "steps")
    crossings = open_ends.groupBy("conv").applyInPandas(_crossings, "part int, number long, enter int, leave int")
    joined = pieces.drop("steps").join(crossings, ["part", "number"], "left")
    names = ["conv_id", "part", "number", *(c.split()[0] for c in content.split(", "))]
    schema = f"conv_id {kind}, part int, number long, {content}, cost long, audit string"
    return joined.select("codes", "enter", "leave", *names).mapInPandas(_repaired, schema)


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its pieces in order. Its text is hashed as it passes and never held whole."""
    summed = ("blank", "duplicate", "truncated", "illegal", "cost")
    current, report = object(), None

    def closed() -> dict:
        low, high, turns, marks, digest = (report.pop(k) for k in ("low", "high", "turns", "marks", "digest"))
        gaps = 0 if low is None else high - low + 1 - turns
        return {**report, "gaps": gaps, "audit": "".join(marks), "repaired_sha256": digest.hexdigest()}

    for batch in batches:
        out = []
        for row in batch.to_dict("records"):
            conv = None if pd.isna(row["conv_id"]) else row["conv_id"]
            if report is None or conv != current:
                if report is not None:
                    out.append(closed())
                current, separator, last_role = conv, "", None
                report = {"conv_id": conv, "low": None, "high": None, "turns": 0, "marks": [], "digest": hashlib.sha256()}
                report |= dict.fromkeys(summed, 0)
            for name in summed:
                report[name] += row[name]
            if last_role is not None:
                report["illegal"] += last_role + row["ends"][0] not in ("su", "ua", "au")
            last_role = row["ends"][1]
            if not pd.isna(row["first_turn"]):
                report["turns"] += int(row["turns"]) - (report["high"] == row["first_turn"])
                report["low"] = int(row["first_turn"]) if report["low"] is None else report["low"]
                report["high"] = int(row["last_turn"])
            report["marks"].append(row["audit"])
            for role, text in zip(row["roles"], row["texts"], strict=True):
                report["digest"].update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        yield pd.DataFrame(out, columns=["conv_id", "gaps", *summed, "audit", "repaired_sha256"])
    if report is not None:
        yield pd.DataFrame([closed()])


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """Per conversation of :func:`repair_conversations`: what was wrong, the repair's cost and edits, and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last. The
    digest is the SHA-256 of the repaired turns as ``role:text`` lines. A
    conversation passes through one task in order for it, piece by piece.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    numbers = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return ordered.mapInPandas(_reports, f"conv_id {kind}, {numbers}, audit string, repaired_sha256 string")
