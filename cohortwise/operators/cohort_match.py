"""Match many code lists against many rows in one pass.

A code-list table can hold hundreds of cohorts. Evaluating each cohort's
predicate separately would scan the data once per cohort; instead the
code table is joined to the rows:

1. Every non-NULL slot value of a row becomes one row ``(system, value)``
   (``inline`` over an array of structs; no shuffle).
2. Prefix codes: each code is split into its literal head (the part before
   the first wildcard) and, if it has wildcards, a LIKE pattern. Each slot
   value is cut to every head length that occurs in the code table, and the
   cut joins the code table on ``(system, length, head)``; a wildcard code
   then also has to pass ``value LIKE pattern``. So ``J44`` is an equi-join
   hit on ``(ICD10CA, 3, 'J44')`` and ``J4_0`` is a hit on
   ``(ICD10CA, 2, 'J4')`` plus ``LIKE 'J4_0%'``.
3. The code table is broadcast when its size is under a checked bound, so
   the rows are never shuffled for the join, and a hot code (say, one that
   matches a third of all slots) costs no more than any other.
4. A stay can hit the same cohort through several slots or codes. Hits are
   reduced to one per ``(row, cohort)``; since all hits of a row come from
   the same task, the partial aggregation before the shuffle already removes
   every duplicate, and only final output rows cross the network. Callers
   that reduce the hits themselves leave this step out.

Rows need a unique row id for step 4. ``with_row_id`` adds one after the
rows' own filters, which therefore still reach the scan.

Claims have few slots and exact codes, so they take a shorter way: each slot
looks up the list of its value's cohorts, and a claim's lists are merged in
place. Nothing is shuffled or held in memory but the code table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise import schemas as S
from cohortwise.operators.filters import valid_patient_predicate
from cohortwise.plans.code_lists import normalized_code

ROW_ID = "_row_id"

PREFIX_SLOTS: Mapping[str, Sequence[str]] = {
    S.ICD10CA: S.DIAGNOSIS_SLOTS,
    S.CCI: S.INTERVENTION_SLOTS,
}
EXACT_SLOTS: Mapping[str, Sequence[str]] = {S.ICD9: S.CLAIM_DIAGNOSIS_SLOTS}

# Code tables up to this many rows are broadcast to every task.
BROADCAST_MAX_CODE_ROWS = 2_000_000


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``_row_id`` to each row (stable for a given scan)."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_CODE_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs on the small side only. Beyond the bound the join is
    left to the planner, which shuffles both sides and splits skewed keys
    under adaptive execution.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def prefix_code_table(codes: DataFrame, systems: Sequence[str] = (S.ICD10CA, S.CCI)) -> DataFrame:
    """Prefix codes ready to join: ``cohort_id``, ``code_system``, ``head``,
    ``head_length`` and ``pattern`` (NULL for codes without wildcards).

    Codes are normalised for their system; NULL codes are dropped and
    repeats collapse. A code that is empty after normalising has an empty
    head and matches every non-NULL slot.
    """
    code = normalized_code(F.col("code_system"), F.col("code"))
    chosen = codes.filter(F.col("code_system").isin(list(systems)) & F.col("code").isNotNull())
    normal = chosen.select("cohort_id", "code_system", code.alias("normal"))
    wildcard = F.col("normal").contains("_") | F.col("normal").contains("%")
    head = F.regexp_extract(F.col("normal"), r"^[^_%]*", 0)
    pattern = F.when(wildcard, F.concat(F.replace(F.col("normal"), F.lit("\\"), F.lit("\\\\")),
                                         F.lit("%")))
    return (normal.select("cohort_id", "code_system", head.alias("head"),
                          F.length(head).alias("head_length"), pattern.alias("pattern"))
            .distinct())


def exact_code_table(codes: DataFrame, systems: Sequence[str] = (S.ICD9,)) -> DataFrame:
    """Exact codes ready to join: ``cohort_id``, ``code_system`` and ``value``, unchanged."""
    return (codes.filter(F.col("code_system").isin(list(systems)) & F.col("code").isNotNull())
            .select("cohort_id", "code_system", F.col("code").alias("value"))
            .distinct())


def slot_values(rows: DataFrame, slots: Mapping[str, Sequence[str]],
                carry: Sequence[str]) -> DataFrame:
    """One row per non-NULL slot value: ``carry`` columns, ``code_system``, ``value``."""
    cells = F.array(*[
        F.struct(F.lit(system).alias("code_system"), F.col(slot).alias("value"))
        for system, names in slots.items() for slot in names])
    return (rows.select(*carry, F.inline(cells))
            .filter(F.col("value").isNotNull()))


def _table_facts(table: DataFrame) -> tuple[int, dict[str, list[int]]]:
    """Row count of a prefix code table and its head lengths per system, in one job."""
    found: dict[str, list[int]] = {}
    rows = 0
    for row in table.groupBy("code_system", "head_length").count().collect():
        found.setdefault(row["code_system"], []).append(int(row["head_length"]))
        rows += int(row["count"])
    return rows, {k: sorted(v) for k, v in found.items()}


def _lengths_for(system: Column, lengths: dict[str, list[int]]) -> Column:
    empty = F.array().cast("array<int>")
    choice: Column | None = None
    for name, values in lengths.items():
        arr = F.array(*[F.lit(v) for v in values])
        choice = F.when(system == F.lit(name), arr) if choice is None else choice.when(
            system == F.lit(name), arr)
    return empty if choice is None else choice.otherwise(empty)


def prefix_hits(rows: DataFrame, table: DataFrame, *, keep: Sequence[str],
                slots: Mapping[str, Sequence[str]] = PREFIX_SLOTS, once: bool = True) -> DataFrame:
    """One row ``(cohort_id, keep...)`` per row and cohort where some slot
    starts with one of the cohort's codes; without ``once``, one for each slot and code that does.

    ``rows`` must carry ``_row_id``, the slot columns and ``keep``;
    ``table`` comes from :func:`prefix_code_table`.
    """
    carry = list(dict.fromkeys([ROW_ID, *keep]))
    values = slot_values(rows, slots, carry)
    size, lengths = _table_facts(table)
    cut = (values
           .select(*carry, "code_system", "value",
                   F.explode(_lengths_for(F.col("code_system"), lengths)).alias("head_length"))
           .filter(F.col("head_length") <= F.length("value"))
           .withColumn("head", F.col("value").substr(F.lit(1), F.col("head_length"))))
    small = size <= BROADCAST_MAX_CODE_ROWS
    joined = cut.join(F.broadcast(table) if small else table,
                      on=["code_system", "head_length", "head"])
    matched = joined.filter(F.col("pattern").isNull() | F.like(F.col("value"), F.col("pattern")))
    out = list(dict.fromkeys(["cohort_id", *keep]))
    if not once:
        return matched.select(*out)
    return matched.select(ROW_ID, *out).dropDuplicates([ROW_ID, "cohort_id"]).select(*out)


def exact_hits(rows: DataFrame, table: DataFrame, *, keep: Sequence[str],
               slots: Mapping[str, Sequence[str]] = EXACT_SLOTS) -> DataFrame:
    """One row ``(cohort_id, keep...)`` per row and cohort where some slot
    equals one of the cohort's codes; ``table`` comes from :func:`exact_code_table`."""
    lists = broadcast_if_small(table.groupBy("code_system", "value").agg(F.collect_list(F.struct("cohort_id")).alias("cohorts")))
    cells = [(system, slot) for system, names in slots.items() for slot in names]
    found = rows.select(*dict.fromkeys([*keep, *[slot for _, slot in cells]]))
    for at, (system, slot) in enumerate(cells):
        own = lists.filter(F.col("code_system") == F.lit(system)).select(F.col("value").alias(f"_value_{at}"), F.col("cohorts").alias(f"_cohorts_{at}"))
        found = found.join(own, F.col(slot) == F.col(f"_value_{at}"), "left")
    merged = F.array_distinct(F.flatten(F.array_compact(F.array(*[f"_cohorts_{at}" for at in range(len(cells))]))))
    return found.select(*keep, F.inline(merged)).select("cohort_id", *keep)


def cohort_matches_discharges(stays: DataFrame, codes: DataFrame,
                              keep: Sequence[str] = (S.STAY_ID, S.PATIENT_KEY), *, once: bool = True) -> DataFrame:
    """One row per cohort and stay of a valid patient matching the cohort's
    ICD-10-CA or CCI prefixes; columns ``cohort_id`` and ``keep``.

    Repeated source rows give repeated output rows; several hits of one row
    within a cohort give one. Without ``once`` they may give several, which
    saves a shuffle where repeats don't matter.
    """
    rows = with_row_id(stays.filter(valid_patient_predicate()))
    return prefix_hits(rows, prefix_code_table(codes), keep=keep, once=once)


def cohort_matches_claims(claims: DataFrame, codes: DataFrame,
                          keep: Sequence[str] = (S.CLAIM_ID, S.PATIENT_KEY)) -> DataFrame:
    """One row per cohort and claim of a valid patient with a diagnosis slot
    equal to one of the cohort's ICD-9 codes; columns ``cohort_id`` and ``keep``."""
    return exact_hits(claims.filter(valid_patient_predicate()), exact_code_table(codes), keep=keep)
