"""Repairing the structure of chat conversations with the fewest edits.

A sound conversation may open with a system message; after that, user and
assistant take turns, and the assistant has the last word. Blank and repeated
messages go. What else is kept, gets another role, goes or is put in is the
cheapest way to a sound conversation, found by a Viterbi search.

The search reads a conversation in order and keeps the cheapest edits for each
state that the kept roles may be in. These survivors are leaves of a tree.
Once all of them descend from one edit, everything up to it is settled and
written, so a long conversation takes no more memory than its open end. Only
where nothing speaks for either order of roles, as when one role says
everything, does the end stay open for long.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

#: What edits cost. A truncated message that isn't deleted costs more.
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: States: nothing kept yet, or the role of the last message that is left.
START, SYSTEM, USER, ASSISTANT = range(4)
TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Insertions that close a conversation from each state.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: STAND_IN[p][q]: what it takes at most to do from state p all that can be done from q.
STAND_IN = ((0, 0, INSERT, 0), (2 * INSERT, 0, INSERT, 2 * INSERT), (INSERT + DELETE, INSERT, 0, INSERT), (DELETE, 0, INSERT, 0))

ROWS_AT_ONCE = 4096
WHITESPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, CUT_OFF = "blank", "duplicate", "truncated"


@lru_cache
def _moves(state: int, initial: str) -> list[tuple[str, int, int]]:
    """Edits, their cost and the next state for a message whose role starts with ``initial``."""
    moves = [("D", DELETE, state)]
    for inserted in ("", "I"):
        before = TURN[state] if inserted else state
        cost = INSERT * len(inserted)
        if initial == "s" and before == START:
            moves.append((inserted + "K", cost, SYSTEM))
        if initial and ROLES[TURN[before]][0] == initial:
            moves.append((inserted + "K", cost, TURN[before]))
        moves.append((inserted + "R", cost + REROLE, TURN[before]))
    return moves


class Edit:
    """A node of the tree of edits; its children refer to it."""

    def __init__(self, before: Edit | None, letters: str, state: int) -> None:
        self.before, self.letters, self.state, self.children = before, letters, state, []
        if before:
            before.children.append(self)


class Search:
    """The survivors of one conversation, ordered by their edits' letters."""

    def __init__(self) -> None:
        self.settled = Edit(None, "", START)
        self.survivors = [(0, self.settled)]

    def read(self, initial: str, truncated: bool) -> None:
        """Extend the survivors by one message.

        Of equally cheap edits, those with the smaller letters survive. No
        survivor's letters begin another's, so the survivors' order decides,
        however long ago they parted.
        """
        best: dict[int, tuple] = {}
        for rank, (cost, edit) in enumerate(self.survivors):
            for letters, more, state in _moves(edit.state, initial):
                way = (cost + more + (TRUNCATED if truncated and letters != "D" else 0), rank, letters)
                if state not in best or way < best[state]:
                    best[state] = way
        ways = sorted((rank, letters, cost, state) for state, (cost, rank, letters) in best.items()
                      if not any(other[0] + STAND_IN[p][state] < cost for p, other in best.items()))
        before = [edit for _, edit in self.survivors]
        self.survivors = [(cost, Edit(before[rank], letters, state)) for rank, letters, cost, state in ways]
        for edit in before:
            while not edit.children and edit.before:
                edit.before.children.remove(edit)
                edit.before, edit = None, edit.before

    def settle(self) -> Iterator[tuple[int, str, int]]:
        """The state before, the letters and the state after each edit that all survivors share."""
        while len(self.settled.children) == 1:
            last, self.settled = self.settled, self.settled.children[0]
            last.children, self.settled.before = [], None
            yield last.state, self.settled.letters, self.settled.state

    def close(self) -> str:
        """Leave only the cheapest survivor; the insertions that must follow it."""
        _, _, edit = min((cost + INSERT * len(CLOSING[edit.state]), rank, edit) for rank, (cost, edit) in enumerate(self.survivors))
        state = edit.state
        while edit.before:
            edit.before.children = [edit]
            edit = edit.before
        return CLOSING[state]


def _edited(messages: Iterator[tuple]) -> Iterator[tuple]:
    """place, edit, turn, found_role, fault, role and text for each (turn, role, text, fault) and each insertion.

    Deletions that a fault requires come at once, others when they are settled.
    """
    search, waiting, place = Search(), deque(), 0

    def settled() -> Iterator[tuple]:
        for before, letters, after in search.settle():
            at, turn, role, text, fault = waiting.popleft()
            if letters[0] == "I":
                yield at - 1, "I", None, None, None, ROLES[TURN[before]], ""
            edit = letters[-1]
            yield at, edit, turn, role, fault, *{"K": (role, text), "R": (ROLES.get(after), text), "D": (None, None)}[edit]

    for turn, role, text, fault in messages:
        place += 2
        if fault in (BLANK, DUPLICATE):
            yield place, "D", turn, role, fault, None, None
            continue
        waiting.append((place, turn, role, text, fault))
        search.read(role[:1], fault == CUT_OFF)
        yield from settled()
    closing = search.close()
    yield from settled()
    for number, role in enumerate(("user", "assistant")[2 - len(closing):], 1):
        yield place + number, "I", None, None, None, role, ""


def _fault(text: Column, repeated: Column) -> Column:
    """A message's first fault, or NULL."""
    body = F.rtrim(text, F.lit(WHITESPACE))
    return F.when(body == "", BLANK).when(repeated, DUPLICATE).when(~F.substring(body, -1, 1).isin(".", "!", "?"), CUT_OFF)


def repair_conversations(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per message and insertion: ``key``, place, edit, turn, found_role, fault, role and text.

    ``edit`` is K for kept, R for given another role, D for deleted and I for
    put in with an empty text; ``place`` orders a conversation's rows. ``role``
    and ``text`` are those after the repair, NULL for deleted messages. Roles
    are told by their first letter. A message's ``fault`` is that it is blank,
    repeats the role and text of an earlier one, or doesn't end in ``.!?``. The
    edits are the cheapest, and of these the first by their letters.

    Messages are taken by turn, those without one first, then by role and text.
    A NULL role or text counts as one blank, and messages without a
    conversation are one of their own. Other columns are ignored. No messages
    give no rows.
    """
    blank = F.lit(" ")
    rows = messages.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                           F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text"))
    same = ["h1", "h2"]
    rows = rows.withColumn("h1", F.xxhash64("key", "role", "text")).withColumn("h2", F.xxhash64(F.lit(1), "text", "role", "key"))
    repeats = rows.groupBy(same).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    later = F.col("first").isNotNull() & F.col("turn").isNotNull() & (F.col("first.turn").isNull() | (F.col("first.turn") < F.col("turn")))
    marked = rows.join(repeats, same, "left").select("key", "turn", "role", "text", *same, later.alias("later"))
    # Equal messages of one turn follow each other here, and all but the first repeat it.
    ordered = marked.withColumn("fault", _fault(F.col("text"), F.col("later"))).repartition("key").sortWithinPartitions(
        "key", F.asc_nulls_first("turn"), "role", "text")

    schema = StructType([messages.schema[key]]).add("place", LongType()).add("edit", StringType()).add("turn", LongType())
    for name in ("found_role", "fault", "role", "text"):
        schema = schema.add(name, StringType())

    def told(own: Iterator[tuple]) -> Iterator[tuple]:
        last = None
        for *message, fault in own:
            yield *message, DUPLICATE if message == last and fault != BLANK else fault
            last = message

    return ordered.select("key", "turn", "role", "text", "fault").mapInArrow(
        _by_conversation(["key", "turn", "role", "text", "fault"], lambda own: _edited(told(own)), schema), schema)


def audit_repairs(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``' result.

    ``gaps`` counts the turns missing between the first and the last, and
    ``blank``, ``duplicate`` and ``truncated`` the messages with these faults.
    ``illegal`` counts neighbours whose roles don't follow each other in a sound
    conversation. ``cost`` is that of all edits, ``audit`` their letters in order,
    and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    """
    schema = StructType([repaired.schema[key]])
    for name in ("gaps", BLANK, DUPLICATE, CUT_OFF, "illegal", "cost"):
        schema = schema.add(name, LongType())
    schema = schema.add("audit", StringType()).add("repaired_sha256", StringType())
    columns = ["edit", "turn", "found_role", "fault", "role", "text"]
    # All rows of a conversation are in one partition already.
    ordered = repaired.sortWithinPartitions(key, "place").select(F.col(key).alias("key"), *columns)
    return ordered.mapInArrow(_by_conversation(["key", *columns], lambda own: [_audited(own)], schema), schema)


def _audited(edits: Iterator[tuple]) -> tuple:
    faults = dict.fromkeys((BLANK, DUPLICATE, CUT_OFF), 0)
    first_turn = last_turn = last_role = None
    turns = illegal = cost = 0
    audit, digest, line_end = bytearray(), sha256(), b""
    for edit, turn, found_role, fault, role, text in edits:
        audit += edit.encode()
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == CUT_OFF and edit != "D" else 0)
        if edit != "D":
            digest.update(line_end + f"{role}:{text}".encode())
            line_end = b"\n"
        if edit != "I":
            if fault:
                faults[fault] += 1
            illegal += last_role is not None and last_role + found_role[:1] not in ("su", "ua", "au")
            last_role = found_role[:1]
            if turn is not None and turn != last_turn:
                first_turn, last_turn, turns = turn if first_turn is None else first_turn, turn, turns + 1
    gaps = last_turn - first_turn + 1 - turns if turns else 0
    return gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()


def _by_conversation(columns: list[str], handle: Callable[[Iterator[tuple]], Iterable[tuple]], schema: StructType) -> Callable:
    """A function over batches that gives ``handle`` each conversation's rows, and puts the conversation before the rows it returns.

    The first of ``columns`` names the conversation; its rows follow each other.
    """
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.field(columns[0]).type, *(pa.int64() if isinstance(field.dataType, LongType) else pa.string() for field in schema.fields[1:])]
        rows = (row for batch in chain([first], batches) for row in zip(*(batch[name].to_pylist() for name in columns), strict=True))
        made = ((name, *row) for name, own in groupby(rows, itemgetter(0)) for row in handle(row[1:] for row in own))
        while held := list(islice(made, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held, strict=True), kinds, strict=True)], names)

    return run
