"""Tokenize and validate lock log lines: ``YYYY-MM-DD HH:MM:SS LEVEL PROCESS_ID RESOURCE_ID``."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from lockweave.functions.ids import is_process, is_resource

NUM_FIELDS = 5
WAIT = "WAIT"
HOLD = "HOLD"
RELEASE = "RELEASE"
TIMEOUT = "TIMEOUT"
# Letters in the level names with a third Unicode case variant: dotless i and long s.
_CASE_VARIANTS = {"I": "Ii\u0131", "S": "Ss\u017f"}

# Tokens are delimited by Unicode whitespace and the four ASCII separator control characters.
# Matching printable ASCII first avoids the Unicode lookup for most characters.
TOKEN_PATTERN = r"(?U)[!-~[^\s\x1c-\x1f]]+"
# Accepted formats for the date (year 0001 or later) and the time of day.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def tokenize_line(line: Column | str) -> Column:
    """Split a line into an ordered array of tokens."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def has_level(sql_expr: str, *levels: str) -> Column:
    """Return true where the uppercased value of ``sql_expr`` is one of ``levels``.

    An IN list of case variants is cheaper than uppercasing every row and allows predicate pushdown.
    """
    variants = (
        "".join(letters)
        for level in levels
        for letters in product(
            *(_CASE_VARIANTS.get(letter, letter + letter.lower()) for letter in level)
        )
    )
    return F.expr(f"{sql_expr} IN ({', '.join(map(repr, variants))})")


def validate_format(tokens_col: str) -> Column:
    """Return the code of the first format check that ``tokens_col`` fails, or ``ok``."""
    date, time, _, process, resource = (
        F.get(tokens_col, index) for index in range(NUM_FIELDS)
    )
    return (
        F.when(F.size(tokens_col) == 0, "blank")
        .when(F.size(tokens_col) < NUM_FIELDS, "short")
        .when(~has_level(f"get({tokens_col}, 2)", WAIT, HOLD), "bad_level")
        .when(~date.rlike(DATE_PATTERN) | date.try_cast("date").isNull(), "bad_date")
        .when(~time.rlike(TIME_PATTERN), "bad_time")
        .when(~is_process(process) | ~is_resource(resource), "bad_id")
        .when(F.size(tokens_col) > NUM_FIELDS, "extra_tokens")
        .otherwise("ok")
    )
