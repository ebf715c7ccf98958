"""Reading measurement text as numbers.

A reading is numeric when, ignoring leading and trailing spaces, it is an optional
sign, digits with an optional decimal point and digits (or a point and digits), and
an optional exponent. Flags such as '76s' (suspect), 'T' (trace), '*', 'M' and
'2.50V' are not numbers, and neither are 'NaN' or 'inf': they become NULL, never 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric reading text: optional sign, digits with optional fraction or a bare fraction,
# optional exponent, surrounded by any number of spaces.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"

# A numeric reading followed by exactly one 's', the suspect-value flag.
SUSPECT_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *s$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(c: Column | str) -> Column:
    """True when the text is a plain number; NULL text gives NULL."""
    return _col(c).rlike(NUMBER_PATTERN)


def is_suspect(c: Column | str) -> Column:
    """True when the text is a number's text followed by one 's'."""
    return _col(c).rlike(SUSPECT_PATTERN)


def coerce_numeric(c: Column | str) -> Column:
    """The reading as a double, or NULL when it is not a plain number."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
