"""Divisibility classes of an integer.

The first matching rule wins, so a multiple of 15 is only ``FizzBuzz``.
Spark's ``%`` keeps the sign of the dividend, and a remainder of zero is zero
whatever the sign, so negative values classify like their absolute value and
0 is ``FizzBuzz``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered (divisor, class label) rules: the first divisor that divides the
# value names its class.
CLASS_RULES: tuple[tuple[int, str], ...] = ((15, "FizzBuzz"), (5, "Buzz"), (3, "Fizz"))

# Label of a value that no rule matches.
UNCLASSIFIED = "None"

# Counted class labels, in output column order, with their total columns.
COUNTED_CLASSES: tuple[tuple[str, str], ...] = (
    ("Fizz", "fizz"),
    ("Buzz", "buzz"),
    ("FizzBuzz", "fizz_buzz"),
)


def classify(value: Column | str, rules: Sequence[tuple[int, str]] = CLASS_RULES,
             unclassified: str = UNCLASSIFIED) -> Column:
    """Class label of an integer column; null when the value is null."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for divisor, label in rules:
        cond = (v % F.lit(divisor)) == 0
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(unclassified))
    )
