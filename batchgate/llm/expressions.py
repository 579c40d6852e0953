"""Column expressions for words and lines."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_lines(text: Column) -> Column:
    """Split the text on line feeds; null or empty input yields one empty line."""
    return F.split(null_to_empty(text), "\n")


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def count_words(text: Column) -> Column:
    """Count the words in the text, returning 0 for null input."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")
