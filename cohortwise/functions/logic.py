"""Boolean combinators that keep predicate trees shallow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(terms: Sequence[Column]) -> Column:
    """OR of ``terms`` as a balanced tree.

    A left-deep chain of thousands of ORs overflows the analyser's stack; a
    balanced tree has depth log2(n).
    """
    terms = list(terms)
    if not terms:
        return F.lit(False)
    while len(terms) > 1:
        paired = [terms[i] | terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def all_of(terms: Sequence[Column]) -> Column:
    """AND of ``terms`` as a balanced tree; true when there are none."""
    terms = list(terms)
    if not terms:
        return F.lit(True)
    while len(terms) > 1:
        paired = [terms[i] & terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]
