"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns can be kept, given another role or deleted,
and empty turns inserted. A node is a place in a conversation together with
the kind of the turn before it; a dynamic program gives the cost from every
node to the end. The audit is the string of the edits' initials, and of the
cheapest repairs the one with the least audit is taken: nodes are ranked by
their least audits of 1, 2, 4, … letters, each from two ranks of half the
length and a pointer that spans them, and the ranks choose among the edits that
lie on a cheapest repair. All conversations of a batch are handled at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"
#: What came before a node: nothing, a system, a user or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = np.array(["", "system", "user", "assistant"])
#: The kind after a new or changed turn, by the kind before it.
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])
_EDITS = b"DIKR"  # in the order of their letters
_DELETE, _INSERT, _KEEP, _REROLE = range(4)
_COSTS = np.array([2, 5, 0, 1])
_UNFINISHED, _NEVER = 5, 1 << 40


def first_faults(conversation: np.ndarray, roles: pa.StringArray, texts: pa.StringArray) -> np.ndarray:
    """0 for a sound turn, 1 blank, 2 the same as an earlier turn of its conversation, 3 cut off before its end."""
    stripped = pc.utf8_rtrim(texts, characters=_SPACE)
    ended = pc.ends_with(stripped, ".")
    for mark in "!?":
        ended = pc.or_(ended, pc.ends_with(stripped, mark))
    code = lambda column: column.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    keys = np.stack([conversation, code(roles), code(texts)])
    repeated = np.ones(len(texts), bool)
    repeated[np.unique(keys, axis=1, return_index=True)[1]] = False
    blank = pc.equal(stripped, "").to_numpy(zero_copy_only=False)
    return np.select([blank, repeated, ~ended.to_numpy(zero_copy_only=False)], [1, 2, 3], 0)


def _edit_targets(kinds: np.ndarray, faults: np.ndarray, place: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the four edits lead from all four nodes of each ``place``, and their costs; ``row`` is -1 after the last turn."""
    before = np.arange(4)
    kind, fault = (np.where(row >= 0, x[row], 0)[:, None] if len(x) else np.zeros((len(row), 1), np.int64) for x in (kinds, faults))
    fits = (kind == _NEXT) | ((kind == _SYSTEM) & (before == _START))
    kind_after = np.stack(np.broadcast_arrays(before, _NEXT, kind, _NEXT * np.ones_like(kind)), axis=2)
    target = (place[:, None, None] + np.array([1, 0, 1, 1])) * 4 + kind_after
    cost = np.tile(_COSTS, (len(place), 4, 1))
    cost[:, :, _KEEP:] += np.where(fault == 3, _UNFINISHED, 0)[:, :, None]
    cost[:, :, _KEEP:][np.broadcast_to(((fault == 1) | (fault == 2))[:, :, None], (len(place), 4, 2))] = _NEVER
    cost[:, :, _KEEP][~fits] = _NEVER
    cost[row < 0] = np.array([_NEVER, _COSTS[_INSERT], _NEVER, _NEVER])
    return np.where(cost < _NEVER, target, place[:, None, None] * 4 + before[:, None]), cost


def _costs_to_end(target: np.ndarray, cost: np.ndarray, last: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The least cost from every node to the end of its conversation, from the last places backwards."""
    total = np.full(len(target) * 4, _NEVER)
    by_size = np.argsort(-sizes, kind="stable")
    longer = np.searchsorted(-sizes[by_size], -np.arange(sizes.max(initial=0) + 1), side="right")
    for back, n in enumerate(longer):
        place = last[by_size[:n]] - back
        best = np.full((n, 4), _NEVER)
        if back:
            best = (cost[place] + total[target[place]])[:, :, [_DELETE, _KEEP, _REROLE]].min(axis=2)
        else:
            best[:, [_START, _ASSISTANT]] = 0
        for _ in range(2):  # a system turn may need two turns after it
            best = np.minimum(best, _COSTS[_INSERT] + best[:, _NEXT])
        total[place[:, None] * 4 + np.arange(4)] = np.minimum(best, _NEVER)
    return total


def least_repairs(sizes: np.ndarray, kinds: np.ndarray, faults: np.ndarray) -> tuple[np.ndarray, ...]:
    """Costs and numbers of edits per conversation, then per edit: letter (0 to 3), turn that it concerns, kind after it.

    ``sizes`` are the conversations' turns; ``kinds`` (1 system, 2 user, 3 assistant, 0 other) and
    ``faults`` describe the turns, one conversation after another.
    """
    places = sizes + 1
    last = np.cumsum(places) - 1
    first = last - sizes
    row = np.arange(places.sum()) - np.repeat(np.arange(len(sizes)), places)
    row[last] = -1
    target, cost = _edit_targets(kinds, faults, np.arange(len(row)), row)
    total = _costs_to_end(target, cost, last, sizes)

    target, cost = target.reshape(-1, 4), cost.reshape(-1, 4)
    cheapest = (cost < _NEVER) & (total[:, None] < _NEVER) & (cost + total[target] == total[:, None])
    ended = ~cheapest.any(axis=1)
    # No two edits of one letter leave a node, so its least audit of any length leads to one node.
    letter = np.where(ended, 0, cheapest.argmax(axis=1) + 1)
    node = np.arange(len(total))
    jump = np.where(ended, node, target[node, letter - 1])
    rank = letter
    while not ended[jump].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    by_rank = np.where(cheapest, np.arange(1, 5) * (rank.max() + 1) + rank[target], np.iinfo(np.int64).max)
    edit = by_rank.argmin(axis=1)

    jumps, steps = [np.where(ended, node, target[node, edit])], (~ended).astype(np.int64)
    while not ended[jumps[-1]].all():
        steps = steps + steps[jumps[-1]]
        jumps.append(jumps[-1][jumps[-1]])
    n_edits = steps[first * 4]
    at, turn = np.repeat(first * 4, n_edits), np.arange(n_edits.sum()) - np.repeat(np.cumsum(n_edits) - n_edits, n_edits)
    for k, jump in enumerate(jumps):
        at = np.where(turn >> k & 1, jump[at], at)
    return total[first * 4], n_edits, edit[at], row[at // 4], jumps[0][at] % 4


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.astype(np.uint8).tobytes()))


def _repair(batches):
    for batch in batches:
        roles, texts = (batch.column(c).flatten() for c in ("roles", "texts"))
        sizes = pc.list_value_length(batch.column("roles")).to_numpy(zero_copy_only=False).astype(np.int64)
        conversation = np.repeat(np.arange(len(sizes)), sizes)
        initial = pc.utf8_slice_codeunits(roles, 0, 1)
        kinds = pc.fill_null(pc.index_in(initial, pa.array(["", "s", "u", "a"])), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        faults = first_faults(conversation, roles, texts)
        follows = np.flatnonzero(conversation[1:] == conversation[:-1])
        odd = follows[(kinds[follows + 1] == 0) | (kinds[follows + 1] != _NEXT[kinds[follows]]) | (kinds[follows] == 0)]
        count = lambda x: pa.array(np.bincount(x, minlength=len(sizes)).astype(np.int64))

        cost, n_edits, edit, row, kind = least_repairs(sizes, kinds, faults)
        stays = edit != _DELETE
        new_roles = pa.concat_arrays([roles, pa.array(_ROLES)]).take(pa.array(np.where(edit == _KEEP, row, len(roles) + kind)[stays]))
        new_texts = pa.concat_arrays([texts, pa.array([""])]).take(pa.array(np.where(edit == _INSERT, len(texts), row)[stays]))
        of_edit = np.repeat(np.arange(len(sizes)), n_edits)
        ends = np.r_[0, np.cumsum(np.bincount(of_edit[stays], minlength=len(sizes)))].astype(np.int32)
        turns = pa.StructArray.from_arrays([new_roles, new_texts], ["role", "text"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("gaps"), *(count(conversation[faults == f]) for f in (1, 2, 3)), count(conversation[odd]),
             pa.array(cost), _strings(np.frombuffer(_EDITS, np.uint8)[edit], n_edits), pa.ListArray.from_arrays(pa.array(ends), turns)],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"],
        )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, null first; equal numbers by role and text. Null roles and texts count
    as empty, and a role is known by its initial. ``gaps`` counts the missing turn numbers; ``blank``,
    ``duplicate`` (role and text seen earlier) and ``truncated`` (not ending in a full stop, question
    or exclamation mark) count turns by their first fault; ``illegal`` counts neighbours that may not
    follow each other. Keeping a turn is free, another role costs 1, deleting 2 and inserting 5;
    blank and duplicate turns must go, and a truncated one that stays costs 5. ``audit`` lists the
    edits (K, R, D, I), and ``repaired`` holds the resulting turns (role, text). Other columns are
    not read. A conversation is one row, so it must fit a task.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    ordered = turns.select("conv_id", F.struct("turn", filled("role"), filled("text")).alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("t")
    )
    numbers = F.array_compact("t.turn")
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
    given = ordered.select("conv_id", gaps.cast("long").alias("gaps"), F.col("t.role").alias("roles"), F.col("t.text").alias("texts"))
    conv_id = given.schema["conv_id"].dataType.simpleString()
    return given.mapInArrow(_repair, f"conv_id {conv_id}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                     "cost long, audit string, repaired array<struct<role:string,text:string>>")
