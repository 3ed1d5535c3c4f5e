"""Column selection for extracts.

Names are matched exactly, case included: Spark resolves column names
case-insensitively by default, so every list is checked against the
source schema before it is handed to ``select``. All checks read only the
schema, never rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cohortwise import schemas as S


class MissingColumnError(ValueError):
    """A column needed by a filter or named in a column list is not in the source."""


def require_columns(df: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Raise ``MissingColumnError`` unless every name is a column of ``df``."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnError(f"{purpose} needs column(s) missing from the source: {missing}")


def unique_columns(columns: Sequence[str] | None) -> list[str] | None:
    """Validate a column list: ``None`` means all columns; repeats collapse
    to their first place. An empty list or a non-string name raises."""
    if columns is None:
        return None
    if isinstance(columns, str):
        columns = [columns]
    names = list(columns)
    if not names:
        raise ValueError("column list is empty; pass None for all columns")
    for name in names:
        if not isinstance(name, str) or not name:
            raise ValueError(f"column names must be non-empty strings, got {name!r}")
    return list(dict.fromkeys(names))


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Keep ``columns`` in the given order; ``None`` keeps every column.

    A name listed twice appears once, in its first place. A name the source
    lacks raises ``MissingColumnError`` before any row is read.
    """
    names = unique_columns(columns)
    if names is None:
        return df
    require_columns(df, names, "column list")
    return df.selectExpr(*[quoted(n) for n in names])


def discharge_columns(df: DataFrame) -> DataFrame:
    """Project stays onto the 65-column preset."""
    require_columns(df, S.DISCHARGE_COLUMNS, "stay preset")
    return df.selectExpr(*[quoted(n) for n in S.DISCHARGE_COLUMNS])


def claim_columns(df: DataFrame) -> DataFrame:
    """Project claims onto the 26-column preset."""
    require_columns(df, S.CLAIM_COLUMNS, "claim preset")
    return df.selectExpr(*[quoted(n) for n in S.CLAIM_COLUMNS])


def pack_code_slots(df: DataFrame) -> DataFrame:
    """Present stay rows with their code slots as two ordered lists.

    The 25 diagnosis slots become ``diag_codes`` and the 20 intervention
    slots ``interv_codes``, in slot order with NULL slots kept, after every
    other column in its source order. A source without the full slot
    groups is returned unchanged.
    """
    present = set(df.columns)
    has_diag = all(c in present for c in S.DIAGNOSIS_SLOTS)
    has_interv = all(c in present for c in S.INTERVENTION_SLOTS)
    if not (has_diag and has_interv):
        return df
    slots = set(S.DIAGNOSIS_SLOTS) | set(S.INTERVENTION_SLOTS)
    others = [quoted(c) for c in df.columns if c not in slots]
    diagnoses = ", ".join(quoted(c) for c in S.DIAGNOSIS_SLOTS)
    interventions = ", ".join(quoted(c) for c in S.INTERVENTION_SLOTS)
    return df.selectExpr(*others, f"array({diagnoses}) AS {S.DIAGNOSIS_LIST}",
                         f"array({interventions}) AS {S.INTERVENTION_LIST}")
