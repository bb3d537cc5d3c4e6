"""Cheapest repair of broken conversations, found by branch and bound.

A sound conversation is empty or alternates between user and assistant, beginning with the
user and ending with the assistant; one system turn may stand in front. Blank turns,
repeated ones and ones that break off are faults. A repair keeps, re-roles or deletes each
turn and may insert empty ones; its audit lists these edits by their initials.

The search goes depth first through the edits with a stack of its own. What the rest of a
conversation costs at the least bounds every branch, a plain repair is the first incumbent,
and each node (turns read, role said last) remembers its cheapest prefix. Branches are
taken in the order of the alphabet, so of equally cheap audits the first one found is the
least, and a prefix that reaches a node later must be cheaper to go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = "sound", "blank", "duplicate", "truncated"
_WHITE_SPACE = " \t\n\v\f\r"
# The role that may follow each last one ("" at the start), and where a repair may end.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_NAMES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}

Turn = tuple[str, str]


def find_faults(turns: list[Turn]) -> list[str]:
    """The first fault that holds for each turn: blank, seen before, or broken off."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(_WHITE_SPACE)
        if not said:
            faults.append(BLANK)
        elif turn in seen:
            faults.append(DUPLICATE)
        else:
            faults.append(SOUND if said[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


def _least_rest(roles: list[str], faults: list[str]) -> list[int]:
    """A lower bound on the cost of the turns from each place on.

    Every faulty turn costs a deletion. Sound neighbours that may not meet cost a new role
    at least, and as much as a deletion when both sides of them alternate, since a new role
    would then clash with the next turn.
    """
    said = "".join(role if fault == SOUND and role in _NAMES else "." for role, fault in zip(roles, faults))
    rest = [0] * (len(said) + 4)
    for k in range(len(said) - 1, -1, -1):
        rest[k] = (faults[k] != SOUND) * DELETE + rest[k + 1]
        if said[k:k + 2] in ("uu", "aa"):
            rest[k] = max(rest[k], RELABEL + rest[k + 2])
        elif said[k:k + 4] in ("uaau", "auua"):
            rest[k] = max(rest[k], DELETE + rest[k + 4])
    return rest


def _plain_cost(roles: list[str], faults: list[str]) -> int:
    """The cost of one quick repair: a sound turn that fits stays, one that doesn't gets the
    other role if the next turn then fits, all others go, and an answer is added at the end."""
    last, cost = "", 0
    for k, (role, fault) in enumerate(zip(roles, faults)):
        following = _NEXT[last]
        if fault == SOUND and (role == following or (role == "s" and not last)):
            last = role
        elif fault == SOUND and roles[k + 1:k + 2] == [_NEXT[following]]:
            last, cost = following, cost + RELABEL
        else:
            cost += DELETE
    return cost + INSERT * {"s": 2, "u": 1}.get(last, 0)


def cheapest_repair(roles: list[str], faults: list[str]) -> tuple[int, str]:
    """``(cost, audit)`` of the cheapest repair, and among equals the least audit.

    ``roles`` are initials. Costs: keep 0, re-role 1, delete 2, insert 5, and 5 more for a
    turn that breaks off and stays. Blank and repeated turns have to go.
    """
    n, rest = len(roles), _least_rest(roles, faults)
    limit, best = _plain_cost(roles, faults) + 1, None
    cheapest: dict[tuple[int, str], int] = {}
    stack = [(0, "", 0, None)]
    while stack:
        at, last, cost, edits = stack.pop()
        if cost + rest[at] >= limit or cheapest.get((at, last), limit) <= cost:
            continue
        cheapest[at, last] = cost
        if at == n and last in _ENDS:
            limit, best = cost, edits
            continue
        branches = []
        following = _NEXT[last]
        if at < n:
            branches.append((at + 1, last, cost + DELETE, ("D", edits)))
        branches.append((at, following, cost + INSERT, ("I", edits)))
        if at < n and faults[at] in (SOUND, TRUNCATED):
            stays = cost + (faults[at] == TRUNCATED) * BROKEN_OFF
            if roles[at] == following or (roles[at] == "s" and not last):
                branches.append((at + 1, roles[at], stays, ("K", edits)))
            branches.append((at + 1, following, stays + RELABEL, ("R", edits)))
        stack += reversed(branches)
    audit = []
    while best:
        edit, best = best
        audit.append(edit)
    return limit, "".join(reversed(audit))


def apply_repair(turns: list[Turn], audit: str) -> list[Turn]:
    """The turns of a conversation after the edits of an audit."""
    repaired, last, rest = [], "", iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = _NAMES[_NEXT[last]]
        last = role[:1]
        repaired.append((role, text))
    return repaired


_ROWS = "array<struct<role:string,text:string>>"
_ADDED = f"faults array<string>, illegal long, cost long, audit string, repaired {_ROWS}"
_KINDS = [pa.list_(pa.string()), pa.int64(), pa.int64(), pa.string(),
          pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        added: list[list] = [[] for _ in _KINDS]
        for said in batch.column("turns").to_pylist():
            turns = [(t["role"], t["text"]) for t in said]
            roles, faults = [role[:1] for role, _ in turns], find_faults(turns)
            cost, audit = cheapest_repair(roles, faults)
            illegal = sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))
            repaired = [{"role": role, "text": text} for role, text in apply_repair(turns, audit)]
            for column, value in zip(added, (faults, illegal, cost, audit, repaired)):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(c, k) for c, k in zip(added, _KINDS))],
            [*batch.schema.names, "faults", "illegal", "cost", "audit", "repaired"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, turns, faults, illegal, cost, audit, repaired)``, one row per
    conversation of ``turns(conv_id, turn, role, text)``.

    ``turns`` are the given ones in the order of ``turn``, NULL first, then role and text;
    ``faults`` names each one's fault. ``gaps`` counts the numbers missing between the
    first and last turn, ``illegal`` the neighbours whose roles may not meet. A NULL role
    or text counts as one space. Repeated rows are turns like others. A NULL ``conv_id`` is
    a conversation of its own; an empty table gives no rows; other columns are not used. A
    conversation is one value in the result, so its turns come together in one task.
    """
    said = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"),
                    F.coalesce("text", F.lit(" ")).alias("text"))
    # Structs are compared field by field, NULL first.
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    numbers = F.filter("turns.turn", lambda k: k.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    rows = talks.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
        .alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_repaired, f"conv_id {kind}, gaps long, turns {_ROWS}, {_ADDED}")


def repair_digests(turns: DataFrame) -> DataFrame:
    """How many turns of each conversation had which fault, its cheapest repair, and a
    digest of the repaired ``role:text`` lines."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))

    def count(fault: str):
        return F.size(F.filter("faults", lambda f: f == fault)).cast("long").alias(fault)

    return repair_conversations(turns).select(
        "conv_id", "gaps", *[count(f) for f in (BLANK, DUPLICATE, TRUNCATED)], "illegal", "cost",
        "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
