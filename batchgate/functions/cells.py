"""Parse raw CSV cells and classify them as missing, numeric, date or malformed.

Each function takes the name of a string column. None of them raises on invalid input, regardless
of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens, matched against the whole cell, case-sensitively and without trimming.
MISSING_TOKENS = ("", "NA", "NaN", "N/A", "na", "n/a", "NULL", "null")

_IS_MISSING_SQL = (
    f"(`{{cell}}` IS NULL OR array_contains(array{MISSING_TOKENS}, `{{cell}}`))"
)

# A plain cast would accept '1d', '0x1p3' and tabs, and reject '-nan'. Cheap byte comparisons rule out
# these cases for nearly all cells; only the rest fall back to the much slower regexes.
_PARSE_NUMBER_SQL = r"""
CASE
    WHEN `{cell}` BETWEEN '+' AND ':' AND contains('0123456789', substring(`{cell}`, -1))
            AND NOT contains(`{cell}`, 'x') AND NOT contains(`{cell}`, 'X')
        OR `{cell}` RLIKE r'(?i)\A *[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity) *\z'
        THEN try_cast(`{cell}` AS double)
    WHEN `{cell}` RLIKE r'\A(?!NaN\z) *[+-]?(?i:nan) *\z' THEN double('NaN')
END
"""

# Spark accepts year 0000, so reject it explicitly.
_PARSE_DATE_SQL = r"""
try_cast(CASE
    WHEN contains(`{cell}`, '0000') THEN NULL
    WHEN `{cell}` RLIKE r'\A\d\d\d\d-\d\d-\d\d\z' THEN `{cell}`
    WHEN `{cell}` RLIKE r'\A\d\d?/\d\d?/\d\d\d\d\z' THEN regexp_replace(`{cell}`, '(.+)/(.+)/(.+)', '$3-$1-$2')
    WHEN `{cell}` RLIKE r'\A\d\d?/\d\d?/\d\d\z' THEN regexp_replace(`{cell}`, '(.+)/(.+)/(.+)', '20$3-$1-$2')
END AS date)
"""


def _expr_from_template(cell: str, template: str) -> Column:
    return F.expr(template.format(cell=cell))


def is_missing(cell: str) -> Column:
    """Return whether the cell is null or a missing-value token."""
    return _expr_from_template(cell, _IS_MISSING_SQL)


def as_text(cell: str) -> Column:
    """Return the cell unchanged, or null if it is missing."""
    return _expr_from_template(cell, f"if({_IS_MISSING_SQL}, NULL, `{{cell}}`)")


def parse_number(cell: str) -> Column:
    """Parse the cell as a double, returning null if it is missing or malformed.

    Accepts a decimal, 'inf', 'infinity' or 'nan' (case-insensitive), with an optional sign and
    surrounding spaces. The exact string 'NaN' is a missing-value token, while 'nan' parses to NaN.
    """
    return _expr_from_template(cell, _PARSE_NUMBER_SQL)


def is_valid_number(cell: str) -> Column:
    """Return whether the cell is a number other than NaN. Infinities are valid."""
    return _expr_from_template(cell, f"nanvl({_PARSE_NUMBER_SQL}, NULL) IS NOT NULL")


def is_malformed_number(cell: str) -> Column:
    """Return whether the cell is neither missing nor a number."""
    return _expr_from_template(
        cell, f"{_PARSE_NUMBER_SQL} IS NULL AND NOT {_IS_MISSING_SQL}"
    )


def parse_date(cell: str) -> Column:
    """Parse a yyyy-MM-dd, M/d/yyyy or M/d/yy (year 20yy) date, returning null if it is invalid."""
    return _expr_from_template(cell, _PARSE_DATE_SQL)


def is_malformed_date(cell: str) -> Column:
    """Return whether the cell is neither missing nor a date."""
    return _expr_from_template(
        cell, f"NOT {_IS_MISSING_SQL} AND {_PARSE_DATE_SQL} IS NULL"
    )


def format_number_cell(column: str) -> Column:
    """Format a double column as a string that round-trips exactly through ``parse_number``."""
    return F.when(F.isnan(column), "nan").otherwise(F.col(column).cast("string"))
