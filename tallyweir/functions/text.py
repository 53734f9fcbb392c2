"""Transaction name normalization. Null text is treated as empty, and whitespace follows the Unicode definition."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    contains,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rlike,
    split,
    substr,
    transform,
    trim,
    upper,
    when,
)

# Characters with the Unicode White_Space property. Python's isspace() also matches four control characters.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in range(0x3001)
    if chr(code_point).isspace() and not 0x1C <= code_point <= 0x1F
)
_WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return null_to_empty(text) != ""


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(null_to_empty(text), lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and replace each run of whitespace with a single space."""
    # Fast path: most names are single-spaced ASCII, and checking that is several times cheaper than replacing.
    is_normalized = rlike(text, lit(r"\A[ -~]*+\z")) & ~contains(text, lit("  "))
    non_null_text = null_to_empty(text)
    return trim(
        when(is_normalized, non_null_text).otherwise(
            regexp_replace(non_null_text, _WHITE_SPACE_RUN, " ")
        )
    )


def name_key(name: Column | str) -> Column:
    """Normalize a name for comparison and rule matching by collapsing whitespace and uppercasing."""
    return upper(collapse_whitespace(name))


def payee(name: Column | str) -> Column:
    """Return the name key without digits, so that receipt and terminal numbers don't create distinct payees."""
    return name_key(regexp_replace(name, "[0-9]+", ""))


def phrase(key: Column | str) -> Column:
    """Reduce a name key to its words by removing transfer codes, digits and punctuation."""
    return trim(regexp_replace(key, r"(?:TF[0-9]{6,}+|[^\p{L}\p{M}])++", " "))


def extract_keywords(key: Column | str) -> Column:
    """Extract distinct candidate rule keywords from a name key: runs of four or more letters A-Z."""
    return array_distinct(regexp_extract_all(key, lit("[A-Z]{4,}"), 0))


def extract_transfer_code(name: Column | str) -> Column:
    """Extract the code shared by both sides of a transfer (``TF`` plus twelve digits), or null if absent."""
    return regexp_substr(upper(name), lit("TF[0-9]{12}"))


def extract_trigrams(text: Column | str) -> Column:
    """Extract distinct trigrams by splitting the text into chunks of three code points from each of three offsets."""
    trigrams_by_offset = [
        regexp_extract_all(substr(text, lit(start)), lit("(?s)..."), 0)
        for start in (1, 2, 3)
    ]
    return array_distinct(concat(*trigrams_by_offset))


def split_tags(field: Column | str) -> Column:
    """Split a ``|``-delimited field into trimmed, non-empty tags, preserving order and duplicates."""
    return array_remove(
        transform(split(null_to_empty(field), r"\|"), trim_whitespace), ""
    )
