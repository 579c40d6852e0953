"""Detect, replace and describe homoglyphs (look-alike characters) in ids."""

import re
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

DELTA = "\N{GREEK CAPITAL LETTER DELTA}"

# "Variants" are homoglyphs of the capital delta, which denotes a gene deletion.
DELTA_VARIANTS = {
    "\N{INCREMENT}": DELTA,
    "\N{MATHEMATICAL BOLD CAPITAL DELTA}": DELTA,
    "\N{MATHEMATICAL ITALIC CAPITAL DELTA}": DELTA,
    "\N{MATHEMATICAL BOLD ITALIC CAPITAL DELTA}": DELTA,
    "\N{MATHEMATICAL SANS-SERIF BOLD CAPITAL DELTA}": DELTA,
    "\N{MATHEMATICAL SANS-SERIF BOLD ITALIC CAPITAL DELTA}": DELTA,
}


def is_ascii(text: Column | str) -> Column:
    """Return whether the text has no character above U+007F, or null for null input."""
    return F.octet_length(text) == F.length(text)


def has_variant(column: str, mapping: Mapping[str, str] = DELTA_VARIANTS) -> Column:
    """Return whether the named column contains a variant from the mapping, or false for null input."""
    # A few byte-level substring searches are several times faster than a single regex.
    predicate = " OR ".join(
        f"contains(`{column}`, string(X'{variant.encode().hex()}'))"
        for variant in mapping
    )
    return F.expr(f"`{column}` IS NOT NULL AND ({predicate})")


def count_variants(
    text: Column | str, mapping: Mapping[str, str] = DELTA_VARIANTS
) -> Column:
    """Count occurrences of the mapping's variants in the text."""
    return F.regexp_count(text, F.lit(variant_pattern(mapping)))


def variant_pattern(mapping: Mapping[str, str] = DELTA_VARIANTS) -> str:
    """Build a regex, valid in both Java and Python, that matches any variant in the mapping."""
    return f"[{re.escape(''.join(mapping))}]"


def replace_variants(
    column: str, mapping: Mapping[str, str] = DELTA_VARIANTS
) -> Column:
    """Replace each variant in the named column with its canonical character."""
    replaced = F.translate(column, "".join(mapping), "".join(mapping.values()))
    return F.when(has_variant(column, mapping), replaced).otherwise(F.col(column))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize the text to Unicode NFC using the ICU library bundled with Spark.

    Spark allows a reflective call only in a projection or a filter, so select the result as a
    column before joining or grouping on it.
    """
    text = F.col(text) if isinstance(text, str) else text
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(~is_ascii(text), composed).otherwise(text)


def match_key(column: str, mapping: Mapping[str, str] = DELTA_VARIANTS) -> Column:
    """Build a join key by replacing variants, then normalizing to NFC. Case and whitespace are preserved."""
    return normalize_nfc(replace_variants(column, mapping))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Other letters, such as the delta, keep their case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def non_ascii_characters(text: Column | str) -> Column:
    """Extract the characters above U+007F into an array, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(r"[^\x00-\x7F]"), 0)


def format_codepoint(character: Column | str) -> Column:
    """Format the character's code point, e.g. 'U+0394'."""
    return F.format_string("U+%04X", F.ascii(character))


def format_codepoints(text: Column | str, if_ascii: str = "") -> Column:
    """Format non-ASCII characters as space-separated '<character>=U+XXXX' entries to distinguish homoglyphs."""
    entries = F.transform(
        non_ascii_characters(text), lambda c: F.concat_ws("=", c, format_codepoint(c))
    )
    return F.when(~is_ascii(text), F.array_join(entries, " ")).otherwise(if_ascii)
