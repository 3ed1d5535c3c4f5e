"""Age filter arguments and the claim age expression.

An age filter is either a two-element band ``(lower, upper)``, inclusive on
both ends, or the open-ended string form ``"65+"``. An upper bound of
``None`` or infinity also means open-ended.
"""

from __future__ import annotations

import math
import numbers
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_FORM = re.compile(r"^\s*(\d+(?:\.\d+)?)\s*\+\s*$")


@dataclass(frozen=True)
class AgeBand:
    """Inclusive age band; ``upper is None`` means no upper bound.

    A reversed band (``lower > upper``) is allowed and selects nothing.
    """

    lower: int | float
    upper: int | float | None = None

    @property
    def open_ended(self) -> bool:
        return self.upper is None


def _number(value: object, what: str) -> int | float:
    if isinstance(value, bool) or not isinstance(value, numbers.Real):
        raise ValueError(f"age {what} must be a number, got {value!r}")
    number = float(value)
    if math.isnan(number):
        raise ValueError(f"age {what} must not be NaN")
    if number.is_integer():
        return int(number)
    return number


def parse_age_filter(age: object) -> AgeBand | None:
    """Turn an age argument into an ``AgeBand``; ``None`` means no age filter.

    Accepted: ``(lower, upper)`` with numbers, ``upper`` possibly ``None`` or
    ``inf``; or a string ``"N+"``. Anything else, including a bare number,
    ``"65"``, ``"18-65"``, ``"abc+"``, ``"+"``, three elements or a missing
    lower bound, raises ``ValueError``.
    """
    if age is None:
        return None
    if isinstance(age, AgeBand):
        return age
    if isinstance(age, str):
        match = _OPEN_FORM.match(age)
        if not match:
            raise ValueError(
                f"age filter must be a (lower, upper) pair or an open form like '65+', got {age!r}")
        return AgeBand(_number(float(match.group(1)), "lower bound"), None)
    if isinstance(age, (tuple, list)):
        if len(age) != 2:
            raise ValueError(f"age band must have exactly two elements, got {len(age)}")
        lower, upper = age
        if lower is None:
            raise ValueError("age band needs a lower bound")
        low = _number(lower, "lower bound")
        if math.isinf(low):
            raise ValueError("age lower bound must be finite")
        if upper is None:
            return AgeBand(low, None)
        up = _number(upper, "upper bound")
        if isinstance(up, float) and math.isinf(up):
            if up < 0:
                return AgeBand(low, up)
            return AgeBand(low, None)
        return AgeBand(low, up)
    raise ValueError(
        f"age filter must be a (lower, upper) pair or an open form like '65+', got {age!r}")


def age_at_service(service_date: str | Column = "serv_dt",
                   birth_year: str | Column = "clnt_birth_year") -> Column:
    """Calendar-year age of a claim: the service year minus the birth year.

    This is not completed age; it can exceed it by one before the birthday.
    NULL when either input is NULL.
    """
    served = F.col(service_date) if isinstance(service_date, str) else service_date
    born = F.col(birth_year) if isinstance(birth_year, str) else birth_year
    return (F.year(served) - born).cast("int")
