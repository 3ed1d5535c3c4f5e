"""Clinical code normalisation and code-slot predicates.

Three code systems are matched differently:

* ICD-10-CA diagnoses: stored without dots; a given code matches every slot
  value that starts with it. Dots are removed from the given code first.
* CCI interventions: stored without dots or hyphens; prefix match after
  removing dots and hyphens from the given code.
* ICD-9 billing diagnoses: exact match against the code as given.

Only the given codes are normalised; stored values are compared as stored,
so case, spaces and dots in stored values count. In a prefix code, ``_``
stands for any one character and ``%`` for any run of characters (the SQL
LIKE wildcards); no other character is special.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.logic import any_of

# Characters that act as wildcards inside a prefix code.
WILDCARDS = ("_", "%")

# Above this many slot-by-code terms, a prefix list is matched with one
# array scan and hashed IN-sets per code length instead of an OR tree.
OR_TREE_MAX_TERMS = 100


def normalize_icd(code: str) -> str:
    """Remove every dot from an ICD-10-CA code: ``J44.0`` becomes ``J440``."""
    return code.replace(".", "")


def normalize_cci(code: str) -> str:
    """Remove every dot and hyphen from a CCI code: ``1.LZ.19.HH-U7`` becomes ``1LZ19HHU7``."""
    return code.replace(".", "").replace("-", "")


def normalize_icd_column(code: str | Column) -> Column:
    """Column form of :func:`normalize_icd`; NULL stays NULL."""
    column = F.col(code) if isinstance(code, str) else code
    return F.translate(column, ".", "")


def normalize_cci_column(code: str | Column) -> Column:
    """Column form of :func:`normalize_cci`; NULL stays NULL."""
    column = F.col(code) if isinstance(code, str) else code
    return F.translate(column, ".-", "")


def has_wildcard(code: str) -> bool:
    return any(w in code for w in WILDCARDS)


def literal_head(code: str) -> str:
    """The part of a prefix code before its first wildcard."""
    cut = len(code)
    for w in WILDCARDS:
        at = code.find(w)
        if at >= 0:
            cut = min(cut, at)
    return code[:cut]


def like_pattern(code: str) -> str:
    """LIKE pattern for a prefix code, with backslash as the escape character."""
    return code.replace("\\", "\\\\") + "%"


def _like_regex(code: str) -> re.Pattern[str]:
    parts = []
    for ch in code:
        if ch == "_":
            parts.append(".")
        elif ch == "%":
            parts.append(".*")
        else:
            parts.append(re.escape(ch))
    return re.compile("".join(parts) + ".*", re.DOTALL)


def check_codes(codes: Iterable[str] | str | None, *, what: str,
                normalize=None, allow_empty: bool = False) -> list[str] | None:
    """Validate a caller's code list and return it normalised.

    ``None`` or an empty list means no code filter and gives ``None``. A bare
    string is taken as a one-code list. A code that is not a string raises
    ``TypeError``; a code that is empty after normalising raises
    ``ValueError`` unless ``allow_empty``.
    """
    if codes is None:
        return None
    if isinstance(codes, str):
        codes = [codes]
    checked: list[str] = []
    for code in codes:
        if not isinstance(code, str):
            raise TypeError(f"{what} codes must be strings, got {code!r}")
        value = normalize(code) if normalize else code
        if not value and not allow_empty:
            raise ValueError(f"{what} code {code!r} is empty after normalising")
        checked.append(value)
    return checked or None


@dataclass(frozen=True)
class PrefixSet:
    """A prefix code list reduced to the codes that can still add matches."""

    literals: tuple[str, ...]
    wildcards: tuple[str, ...]

    @property
    def size(self) -> int:
        return len(self.literals) + len(self.wildcards)


def reduce_prefixes(codes: Sequence[str]) -> PrefixSet:
    """Drop repeats and codes that a shorter code already covers.

    ``J44`` covers ``J440`` and ``J4_0``; the empty code covers everything.
    The result matches exactly the same values as the input list.
    """
    unique = dict.fromkeys(codes)
    literals = {c for c in unique if not has_wildcard(c)}

    def covered(text: str, shortest: int) -> bool:
        """Whether some listed code, ``shortest`` characters shorter at least, begins ``text``."""
        return any(text[:length] in literals for length in range(len(text) - shortest + 1))

    kept = sorted((c for c in literals if not covered(c, 1)), key=lambda c: (len(c), c))
    kept_wild = [c for c in unique if has_wildcard(c) and not covered(literal_head(c), 0)]
    if kept_wild:
        regexes = [_like_regex(w) for w in kept_wild]
        kept = [c for c in kept if not any(r.match(c) for r in regexes)]
    return PrefixSet(tuple(kept), tuple(kept_wild))


def _slot_columns(slots: Sequence[str]) -> list[Column]:
    return [F.col(s) for s in slots]


def _plain(codes: Sequence[str]) -> bool:
    """Codes that read the same in a SQL string literal under any parser setting."""
    return all("\\" not in c and "'" not in c for c in codes)


def _sql_string(value: str) -> str:
    return "'" + value + "'"


def _sql_name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _sql_any(terms: list[str]) -> str:
    """Balanced OR of SQL terms, so the parsed tree has depth log2(n)."""
    if not terms:
        return "false"
    while len(terms) > 1:
        paired = [f"({terms[i]} OR {terms[i + 1]})" for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def prefix_match(slots: Sequence[str], codes: Sequence[str], *,
                 max_terms: int = OR_TREE_MAX_TERMS) -> Column:
    """True when some slot starts with some code (codes already normalised).

    Short lists become a balanced OR of ``startswith`` and ``like`` terms,
    which Parquet and JDBC sources can evaluate. Long lists become a single
    ``exists`` over the slot array, with one hashed IN-set per code length,
    so the plan stays small however many codes there are. NULL slots never
    match. The result is NULL rather than false when no slot matches and
    some slot is NULL, which a filter treats as false.

    The predicate is handed to Spark as one SQL expression, which costs one
    call however many terms it has; codes holding a backslash or a quote
    are built term by term instead.
    """
    reduced = reduce_prefixes(codes)
    if reduced.size == 0 or not slots:
        return F.lit(False)
    by_length: dict[int, list[str]] = {}
    for code in reduced.literals:
        by_length.setdefault(len(code), []).append(code)
    or_tree = len(slots) * reduced.size <= max_terms
    if _plain(reduced.literals) and _plain(reduced.wildcards):
        return F.expr(_prefix_sql(slots, reduced, by_length, or_tree))
    return _prefix_columns(slots, reduced, by_length, or_tree)


def _prefix_sql(slots: Sequence[str], reduced: PrefixSet, by_length: dict[int, list[str]],
                or_tree: bool) -> str:
    if or_tree:
        terms = []
        for slot in slots:
            name = _sql_name(slot)
            terms.extend(f"startswith({name}, {_sql_string(code)})" for code in reduced.literals)
            terms.extend(f"({name} LIKE {_sql_string(like_pattern(code))})"
                         for code in reduced.wildcards)
        return _sql_any(terms)
    tests = []
    for length, group in sorted(by_length.items()):
        if length == 0:
            tests.append("(_slot IS NOT NULL)")
        else:
            listed = ", ".join(_sql_string(code) for code in group)
            tests.append(f"(substring(_slot, 1, {length}) IN ({listed}))")
    tests.extend(f"(_slot LIKE {_sql_string(like_pattern(code))})" for code in reduced.wildcards)
    values = ", ".join(_sql_name(slot) for slot in slots)
    return f"exists(array({values}), _slot -> {_sql_any(tests)})"


def _prefix_columns(slots: Sequence[str], reduced: PrefixSet, by_length: dict[int, list[str]],
                    or_tree: bool) -> Column:
    columns = _slot_columns(slots)
    if or_tree:
        terms = []
        for column in columns:
            terms.extend(column.startswith(code) for code in reduced.literals)
            terms.extend(F.like(column, F.lit(like_pattern(code))) for code in reduced.wildcards)
        return any_of(terms)

    def slot_hits(value: Column) -> Column:
        tests = []
        for length, group in sorted(by_length.items()):
            if length == 0:
                tests.append(value.isNotNull())
            else:
                tests.append(value.substr(1, length).isin(group))
        tests.extend(F.like(value, F.lit(like_pattern(code))) for code in reduced.wildcards)
        return any_of(tests)

    return F.exists(F.array(*columns), slot_hits)


def exact_match(slots: Sequence[str], codes: Sequence[str]) -> Column:
    """True when some slot equals some code exactly; NULL slots never match."""
    unique = list(dict.fromkeys(codes))
    if not unique or not slots:
        return F.lit(False)
    if _plain(unique):
        listed = ", ".join(_sql_string(code) for code in unique)
        return F.expr(_sql_any([f"({_sql_name(slot)} IN ({listed}))" for slot in slots]))
    return any_of([column.isin(unique) for column in _slot_columns(slots)])
