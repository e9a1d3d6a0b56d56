"""Conversations brought back into a valid order of roles by the cheapest edits.

Every turn is kept, given another role or deleted, and empty turns may be inserted.  The letters
of the edits in their order are the conversation's audit.  A dynamic program finds the least cost
from every position and state of the role grammar.  Among the cheapest edits the least audit wins:
nodes of the optimal arcs are ranked by their next 1, 2, 4, 8, … audit letters, each round joining
the ranks of two halves, and the final ranks choose one arc at every node.  Pointers along these
arcs are doubled as well, which spells the whole path in logarithmically many steps.

A conversation arrives at its task twice, first as a few bytes per turn, then as text.  Edits are
found on the first part, so texts pass through without being gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = r"^[\x20\x09-\x0D]*\z"
UNFINISHED = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"

ROLES = ["system", "user", "assistant"]  # told apart by their first letters
DELETE_COST, CHANGE_COST, UNFINISHED_COST = 3, 2, 1
CHUNK_TURNS = 50_000
FAR = 1 << 40


@dataclass(frozen=True)
class RoleGrammar:
    """An automaton over roles: ``follow[state][role]`` is the next state, -1 where none is.

    The first state is the beginning; ``final`` are the states in which a conversation may end.
    """

    follow: tuple[tuple[int, ...], ...]
    final: tuple[int, ...]


# Nothing, or an optional system turn and then user and assistant by turns, ending with the assistant.
CHAT = RoleGrammar(((1, 2, -1), (-1, 2, -1), (-1, -1, 3), (-1, 2, -1)), (0, 3))

# Edits by audit letter; inserted and changed turns become user (1) or assistant (2).
EDITS = [("D", None), ("I", 1), ("I", 2), ("K", None), ("R", 1), ("R", 2)]
LETTERS = np.array([ord(letter) for letter, _ in EDITS])


class _Arcs:
    """Edits of many conversations as arcs between nodes (position, grammar state).

    A conversation of n turns has n + 1 positions.  ``role`` is 0 to 2, or 3 for an unknown one.
    """

    def __init__(self, grammar: RoleGrammar, sizes: np.ndarray, role: np.ndarray, drop: np.ndarray, unfinished: np.ndarray):
        self.states = len(grammar.follow)
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        self.sizes = sizes
        turns = np.ones(self.last[-1] + 1, bool)
        turns[self.last] = False
        self.turn = np.flatnonzero(turns)
        # One more state, out of reach, stands for "no next state"; one more role for unknown ones.
        self.follow = np.full((self.states + 1, 4), self.states)
        self.follow[: self.states, :3] = [[self.states if t < 0 else t for t in row] for row in grammar.follow]
        self.role, self.drop, self.extra = (np.zeros(len(turns), np.int64) for _ in range(3))
        self.role[self.turn], self.drop[self.turn] = role, drop * FAR
        self.extra[self.turn] = unfinished * UNFINISHED_COST
        self.cost = np.full((len(turns), self.states + 1), FAR)
        self.cost[np.ix_(self.last, grammar.final)] = 0
        self._cheapest()

    def edit(self, number: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cost, next position and next state of one edit at positions ``at``, for every state."""
        letter, role = EDITS[number]
        states = np.arange(self.states)[None, :]
        if letter == "D":
            return np.full((len(at), 1), DELETE_COST), at + 1, np.broadcast_to(states, (len(at), self.states))
        if letter == "I":
            return np.full((len(at), 1), CHANGE_COST), at, self.follow[states, role].repeat(len(at), 0)
        kept = (self.extra + self.drop)[at][:, None]
        if letter == "K":
            return kept, at + 1, self.follow[states, self.role[at][:, None]]
        return kept + CHANGE_COST, at + 1, self.follow[states, role].repeat(len(at), 0)

    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Least costs between states: of inserted turns alone, and of these and one turn of each kind."""
        states = range(self.states)
        insert = np.full((self.states, self.states), FAR)
        insert[states, states] = 0
        for _ in states:
            for s in states:
                for following in self.follow[s, 1:3]:
                    if following < self.states:
                        insert[s] = np.minimum(insert[s], CHANGE_COST + insert[following])
        step = np.full((16, self.states, self.states + 1), FAR)
        for kind in range(16):
            role, drop, unfinished = kind // 4, kind // 2 % 2, kind % 2
            step[kind, states, states] = DELETE_COST
            for s in states if not drop else ():
                for letter, changed in EDITS[3:]:
                    following = self.follow[s, role if letter == "K" else changed]
                    paid = unfinished * UNFINISHED_COST + (letter == "R") * CHANGE_COST
                    step[kind, s, following] = min(step[kind, s, following], paid)
        step = step[:, :, : self.states]
        return insert, (insert[None, :, :, None] + step[:, None]).min(2)

    def _cheapest(self) -> None:
        """Least cost from every node to a valid end, from the last positions to the first."""
        insert, step = self._steps()
        cost = self.cost[:, : self.states]
        cost[self.last] = (insert + cost[self.last][:, None, :]).min(2)
        kind = self.role * 4 + (self.drop > 0) * 2 + self.extra
        for back in range(1, self.sizes.max() + 1):
            at = self.last[self.sizes >= back] - back
            cost[at] = (step[kind[at]] + cost[at + 1][:, None, :]).min(2)

    def optimal(self) -> np.ndarray:
        """Next node by edit and node, -1 where the edit is not part of a cheapest repair."""
        target = np.full((len(EDITS), self.cost.shape[0], self.states), -1)
        for number, (letter, _) in enumerate(EDITS):
            at = np.arange(self.cost.shape[0]) if letter == "I" else self.turn
            paid, position, state = self.edit(number, at)
            best = self.cost[at, : self.states]
            fits = (best < FAR) & (paid + self.cost[position[:, None], state] == best)
            target[number, at] = np.where(fits, position[:, None] * self.states + state, -1)
        return target.reshape(len(EDITS), -1)


def least_arcs(target: np.ndarray, states: int) -> np.ndarray:
    """For every node the arc that begins its least audit; -1 where the audit ends.

    ``rank`` orders nodes by their next audit letters.  Equal letters lead to one position, but
    maybe to several states: ``reach`` holds them all until later letters tell them apart.
    """
    nodes = target.shape[1]
    letter = np.where(target >= 0, LETTERS[:, None], 0x7F)
    rank = np.where((target < 0).all(0), 0, letter.min(0))
    position = np.arange(nodes) // states
    reach = np.zeros((nodes, states), bool)
    reach[np.arange(nodes), np.arange(nodes) % states] = rank == 0
    for arc in range(len(EDITS)):
        node = np.flatnonzero((target[arc] >= 0) & (letter[arc] == rank))
        position[node] = target[arc, node] // states
        reach[node, target[arc, node] % states] = True
    while True:
        ahead = position[:, None] * states + np.arange(states)
        later = np.where(reach, rank[ahead], nodes + 0x7F)
        least = reach & (later == later.min(1, keepdims=True))
        rank = np.unique(rank * (nodes + 0x80) + later.min(1), return_inverse=True)[1]
        moved = position[ahead[np.arange(nodes), least.argmax(1)]]
        reached = (least[:, :, None] & reach[ahead]).any(1)
        if (moved == position).all() and (reached == reach).all():
            break
        position, reach = moved, reached
    order = np.where(target >= 0, LETTERS[:, None] * nodes + rank[target], FAR)
    return np.where((target >= 0).any(0), order.argmin(0), -1)


def cheapest_edits(
    sizes: np.ndarray, role: np.ndarray, drop: np.ndarray, unfinished: np.ndarray, grammar: RoleGrammar = CHAT
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Cost and edits (numbers in ``EDITS``) of each conversation; its turns lie one after another."""
    arcs = _Arcs(grammar, sizes, role, drop, unfinished)
    target = arcs.optimal()
    choice = least_arcs(target, arcs.states)
    ended = choice < 0
    jump = np.where(ended, np.arange(len(choice)), target[choice, np.arange(len(choice))])
    start = arcs.first * arcs.states
    talk, step, node = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), start
    live = ~ended[node]
    talk, step, node, length = talk[live], step[live], node[live], 1
    while len(node):
        ahead = jump[node]
        live = ~ended[ahead]
        if not live.any():
            break
        talk = np.concatenate([talk, talk[live]])
        step = np.concatenate([step, step[live] + length])
        node = np.concatenate([node, ahead[live]])
        jump, length = jump[jump], 2 * length
    order = np.lexsort([step, talk])
    edits = np.split(choice[node[order]], np.cumsum(np.bincount(talk, minlength=len(sizes)))[:-1])
    return arcs.cost[arcs.first, 0], edits


@dataclass
class _Repair:
    measures: list[int]
    edits: np.ndarray


def _faults(digests: np.ndarray, talk: np.ndarray, blank: np.ndarray, open_end: np.ndarray):
    """Blank, repeated and unfinished turns; only the first fault of a turn counts."""
    keys = np.column_stack([talk, digests])
    first = np.unique(keys, axis=0, return_index=True)[1]
    again = np.ones(len(talk), bool)
    again[first] = False
    repeated = again & ~blank
    return repeated, open_end & ~blank & ~repeated


def _repair_chunk(turns: pa.Table, grammar: RoleGrammar) -> dict:
    """Repairs by conversation of a table of short rows that holds whole conversations."""
    ids = turns["conversation"].combine_chunks()
    new = np.array([True] + [a != b for a, b in zip(ids[1:].to_pylist(), ids[:-1].to_pylist())])
    talk, start = np.cumsum(new) - 1, np.flatnonzero(new)
    sizes = np.diff(np.append(start, len(new)))
    role = turns["role_no"].to_numpy()
    blank = turns["blank"].to_numpy()
    repeated, unfinished = _faults(
        np.column_stack([turns["digest_a"].to_numpy(), turns["digest_b"].to_numpy()]), talk, blank, turns["open_end"].to_numpy()
    )
    legal = np.zeros((4, 4), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True
    illegal = np.append(~legal[role[:-1], role[1:]] & ~new[1:], False)
    cost, edits = cheapest_edits(sizes, role, blank | repeated, unfinished, grammar)
    counts = [np.add.reduceat(x.astype(np.int64), start) for x in (blank, repeated, unfinished, illegal)]
    turn = turns["turn"].to_pylist()
    found = {}
    for i, (at, size) in enumerate(zip(start.tolist(), sizes.tolist())):
        known = {t for t in turn[at : at + size] if t is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        found[ids[at].as_py()] = _Repair([gaps, *(int(c[i]) for c in counts), int(cost[i])], edits[i].astype(np.int8))
    return found


def _split(batches: Iterator[pa.RecordBatch], grammar: RoleGrammar) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    """All repairs of a partition, then the batches of its texts."""
    repairs: dict = {}
    held: list[pa.RecordBatch] = []

    def settle(last: bool) -> None:
        table = pa.Table.from_batches(held)
        ids = table["conversation"]
        end = len(table)
        if not last:  # the last conversation may go on in the next batch
            while end and ids[end - 1].as_py() == ids[len(table) - 1].as_py():
                end -= 1
        if end:
            repairs.update(_repair_chunk(table.slice(0, end), grammar))
            held[:] = table.slice(end).to_batches()

    texts = None
    for batch in batches:
        short = int((batch.column("part").to_numpy() == 0).sum())
        if short:
            held.append(batch.slice(0, short))
            if sum(map(len, held)) >= CHUNK_TURNS:
                settle(False)
        if short < len(batch):
            texts = batch.slice(short)
            break
    if held:
        settle(True)

    def rest() -> Iterator[pa.RecordBatch]:
        if texts is not None:
            yield texts
            yield from batches

    yield repairs, rest()


def _repaired_turns(edits: np.ndarray, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit letter, role and text of every turn of the repaired conversation."""
    for number in edits:
        letter, role = EDITS[number]
        if letter == "I":
            yield letter, ROLES[role], ""
            continue
        own, text = next(turns)
        if letter != "D":
            yield letter, own if role is None else ROLES[role], text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    """Conversations one after another, each as a stream of (role, text) to be read to its end."""
    rows = (
        row
        for batch in batches
        for row in zip(*(batch.column(c).to_pylist() for c in ("conversation", "role", "text")))
    )
    ahead = next(rows, None)

    def turns(conversation):
        nonlocal ahead
        while ahead is not None and ahead[0] == conversation:
            current, ahead = ahead, next(rows, None)
            yield current[1:]

    while ahead is not None:
        yield ahead[0], turns(ahead[0])


MEASURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _laid_out(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each turn as a short row and as a text row; a task gets all its short rows first."""
    role = F.coalesce(F.col(role_col).cast("string"), F.lit(""))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = turns.select(
        F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text")
    ).where(F.col("conversation").isNotNull())
    initial = F.substring("role", 1, 1)
    number = F.coalesce(*[F.when(initial == name[0], i) for i, name in enumerate(ROLES)], F.lit(len(ROLES)))
    full = rows.select(
        "*",
        number.cast("long").alias("role_no"),
        F.col("text").rlike(BLANK).alias("blank"),
        F.col("text").rlike(UNFINISHED).alias("open_end"),
        F.xxhash64("role", "text").alias("digest_a"),
        F.xxhash64("text", F.lit(1), "role").alias("digest_b"),
    )
    part = F.explode(F.array(F.lit(0), F.lit(1))).alias("part")
    twice = full.select("*", part).withColumns(
        {c: F.when(F.col("part") == 1, F.col(c)) for c in ("role", "text")}
    )
    order = ["part", "conversation", F.col("turn").asc_nulls_first(), "role_no", "digest_a", "digest_b"]
    return twice.repartition("conversation").sortWithinPartitions(*order)


def repair_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    grammar: RoleGrammar = CHAT,
) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation.

    A blank turn, or one whose role and text came before, must be deleted; an unfinished one (its
    last character that is no space is none of ``.!?``) costs 1 where it stays.  Deleting costs 3,
    another role 2, an inserted empty turn 2.  Returns ``id_col``; ``gaps`` (missing turn numbers);
    ``blank``, ``duplicate``, ``truncated`` turns; ``illegal`` neighbours; ``cost``; ``audit``, the
    letters K(eep), R(ole), D(elete), I(nsert); and ``repaired_sha256`` over ``role:text`` lines.

    Turns without a number come first, turns of one number in a fixed order.  A null role or text is
    an empty one; rows without a conversation are left out; other columns are ignored.  A task holds
    some 500 bytes for each turn of its longest conversation, and no texts beyond one batch.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repairs, texts in _split(iter(batches), grammar):
            out: list[tuple] = []
            for conversation, own in _conversations(texts):
                found, digest, glue = repairs.pop(conversation), hashlib.sha256(), ""
                for _, role, text in _repaired_turns(found.edits, own):
                    digest.update(f"{glue}{role}:{text}".encode())
                    glue = "\n"
                for _ in own:  # an impossible repair has no edits
                    pass
                audit = LETTERS[found.edits].astype(np.uint8).tobytes().decode()
                out.append((conversation, *found.measures, audit, digest.hexdigest()))
                if len(out) == 10_000:
                    yield _batch(out, kind)
                    out = []
            if out:
                yield _batch(out, kind)

    laid_out = _laid_out(turns, id_col, turn_col, role_col, text_col)
    kind = _arrow_type(laid_out, "conversation")
    spark_kind = laid_out.schema["conversation"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in MEASURES)
    found = laid_out.mapInArrow(repair, f"conversation {spark_kind}, {columns}, audit string, repaired_sha256 string")
    return found.withColumnRenamed("conversation", id_col)


def repaired_turns(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    grammar: RoleGrammar = CHAT,
) -> DataFrame:
    """The repaired conversations themselves: ``id_col``, ``turn`` (from 0), ``edit``, ``role``, ``text``.

    Faults, costs and odd rows are those of :func:`repair_conversations`.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repairs, texts in _split(iter(batches), grammar):
            out: list[tuple] = []
            for conversation, own in _conversations(texts):
                for number, row in enumerate(_repaired_turns(repairs.pop(conversation).edits, own)):
                    out.append((conversation, number, *row))
                    if len(out) == 1_000:
                        yield _turn_batch(out, kind)
                        out = []
                for _ in own:
                    pass
            if out:
                yield _turn_batch(out, kind)

    laid_out = _laid_out(turns, id_col, turn_col, role_col, text_col)
    kind = _arrow_type(laid_out, "conversation")
    spark_kind = laid_out.schema["conversation"].dataType.simpleString()
    found = laid_out.mapInArrow(repair, f"conversation {spark_kind}, turn long, edit string, role string, text string")
    return found.select(F.col("conversation").alias(id_col), "turn", "edit", "role", "text")


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * len(MEASURES), pa.string(), pa.string()]
    names = ["conversation", *MEASURES, "audit", "repaired_sha256"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _turn_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["conversation", "turn", "edit", "role", "text"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
