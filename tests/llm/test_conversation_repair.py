"""Repairs of small conversations, made up for the tests, against a search through all edits."""

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from cohortwise.llm import conversation_repair
from cohortwise.llm.conversation_repair import audit_repairs, repair_conversations

SCHEMA = "conv_id int, turn int, role string, text string"


def repaired_plainly(rows):
    faults, seen, choices = [], set(), []
    inserted = [[], [("I", 5, "user", "")], [("I", 5, "assistant", "")], [("I", 5, "user", ""), ("I", 5, "assistant", "")]]
    for _, role, text in rows:
        body = re.sub("[ \t-\r]+$", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
        more = 5 * (faults[-1] == "truncated")
        keep = [] if faults[-1] in ("blank", "duplicate") else [[("K", more, role, text)], [("R", 1 + more, "user", text)], [("R", 1 + more, "assistant", text)]]
        choices += [inserted, [[("D", 2, None, None)], *keep]]
    ways = []
    for groups in product(*choices, inserted):
        edits = [edit for group in groups for edit in group]
        left = [(role, text) for letter, _, role, text in edits if letter != "D"]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in left)):
            ways.append((sum(edit[1] for edit in edits), "".join(edit[0] for edit in edits), "\n".join(f"{role}:{text}" for role, text in left)))
    cost, audit, lines = min(ways)
    turns = [turn for turn, *_ in rows if turn is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def test_cheapest_edits_as_by_trying_all(spark):
    rng = random.Random(4)
    talks = {}
    for key in range(150):
        rows = [(rng.choice([None, turn, turn, turn + 1]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]),
                 rng.choice(["a.", "b.", "c!", "d? \n", "e", "f", " ", ""])) for turn in range(rng.randint(1, 4))]
        talks[key] = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    rows = [(key, *row, "x") for key, talk in talks.items() for row in talk]
    table = spark.createDataFrame(rows, SCHEMA + ", place string").repartition(4)
    found = {row[0]: tuple(row)[1:] for row in audit_repairs(repair_conversations(table)).collect()}
    assert found == {key: repaired_plainly(talk) for key, talk in talks.items()}


def test_sound_conversation_stays_as_it_is(spark):
    talk = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Good day.")]
    rows = repair_conversations(spark.createDataFrame(talk, SCHEMA)).orderBy("place").collect()
    assert [(row["conv_id"], row["turn"], row["role"], row["text"]) for row in rows] == talk
    assert {row["edit"] for row in rows} == {"K"}


@pytest.mark.parametrize("roles", ["ua", "uuaa", "uau"])
def test_long_conversations_settle_early(roles):
    search, most, settled = conversation_repair.Search(), 0, 0
    for at in range(3000):
        search.read(roles[at % len(roles)], at % 7 == 0)
        settled += len(list(search.settle()))
        most = max(most, at + 1 - settled)
    assert most < 20


def test_run_of_repeated_messages_is_not_held(spark):
    talk = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("Again.").alias("text"))
    row = audit_repairs(repair_conversations(talk)).first()
    assert (row["duplicate"], row["audit"]) == (19_999, "D" * 20_000)


def test_nulls_and_empty_tables(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (2, None, "user", None), (2, None, "user", None)]
    found = {row["conv_id"]: row for row in audit_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (found[None]["audit"], found[2]["audit"], found[2]["blank"]) == ("DD", "DD", 2)
    assert audit_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
