"""The number grammar of the raw text readers.

A line is a number when, after removing surrounding spaces, tabs, CR and LF, it is an
optional ASCII sign followed by ASCII digits with an optional point and further digits
(or a point and digits), then an optional exponent; or, ignoring case, an optional sign
and ``nan``, ``inf`` or ``infinity``. Spark's own cast is more lenient (it accepts ``1d``,
``1f`` and hexadecimal floats), so the grammar is checked first and the cast only sees
text that already matches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a raw line: space, tab, CR and LF.
LINE_PAD = " \t\r\n"

# A sign, then digits with an optional fraction or a bare fraction and an optional exponent,
# or a special value in any case. \z is the very end: $ would also match before a last line
# separator such as U+2028.
NUMBER_PATTERN = r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip_line(c, pad: str = LINE_PAD) -> Column:
    """Remove the given characters from both ends of a string column."""
    return F.btrim(_col(c), F.lit(pad))


def is_number(c) -> Column:
    """True when the (already stripped) text is a number by the grammar above."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_valid_number(c) -> Column:
    """Parse stripped text already known to be a number (see ``is_number``) into a double.

    Only plain string tests are needed once the grammar has matched: ``nan`` with any sign
    gives NaN, ``inf``/``infinity`` give signed infinity, anything else is a decimal that
    Spark's cast reads exactly (``-0`` gives -0.0).
    """
    c = _col(c)
    low = F.lower(c)
    return (
        F.when(low.contains("nan"), F.lit(float("nan")))
        .when(low.contains("inf"), F.when(c.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(c.try_cast("double"))
    )


def parse_number(c) -> Column:
    """Parse stripped text into a double when it satisfies ``is_number``; NULL otherwise."""
    return F.when(is_number(c), parse_valid_number(c))
