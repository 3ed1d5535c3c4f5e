"""Date arguments of the window filters."""

from __future__ import annotations

import datetime as dt


def parse_date(value: str | dt.date, name: str = "date") -> dt.date:
    """Return ``value`` as a ``datetime.date``.

    Strings must be ISO dates (``YYYY-MM-DD``); they are parsed in Python
    because Spark's string-to-date cast also accepts partial forms such as
    ``2020-12``. A ``datetime`` is reduced to its date.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        text = value.strip()
        if len(text) != 10:
            raise ValueError(f"{name} must be an ISO date YYYY-MM-DD, got {value!r}")
        try:
            return dt.date.fromisoformat(text)
        except ValueError as exc:
            raise ValueError(f"{name} must be an ISO date YYYY-MM-DD, got {value!r}") from exc
    raise TypeError(f"{name} must be a str or datetime.date, got {type(value).__name__}")
