"""String cleaning, normalization and concatenation."""

import string
import unicodedata
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    collate,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    translate,
    trim,
    upper,
    when,
)

# All Unicode whitespace characters; U+3000 is the highest.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same characters, for use inside a regex character class.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# A function that normalizes a string column for comparison.
Normalizer = Callable[[Column], Column]


def _strip_accents(letter: str) -> str:
    base, *accents = unicodedata.normalize("NFD", letter)
    return base if accents and letter.islower() else letter


# Maps accented lowercase Latin, Greek and Cyrillic letters to their base letters.
# Unicode does not decompose letters with a stroke, or the final sigma.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0x2000))
    if (plain := _strip_accents(letter)) != letter
} | {"đ": "d", "ħ": "h", "ł": "l", "ø": "o", "ς": "σ"}


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Blank strings become empty, not null."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def squeeze(text: Column | str) -> Column:
    """Collapse consecutive whitespace into one space and trim. Blank strings become null."""
    return null_if_empty(trim(regexp_replace(text, f"[{SPACE_CLASS}]+", " ")))


def match_key(text: Column | str) -> Column:
    """Normalize a name or address for matching: collapse whitespace, trim and lowercase."""
    return lower(squeeze(text))


def upper_trim(text: Column | str) -> Column:
    """Trim and uppercase a code, such as a model or VIN, for comparison. Accents are preserved."""
    return upper(trim(text))


def fold_spelling(text: Column) -> Column:
    """Build a case- and accent-insensitive comparison key for large tables, preserving spaces.

    This approximates the UNICODE_CI_AI collation with a plain key that is computed once per row.
    Grouping or joining on collated text calls ICU for every hash and every sort comparison,
    which is many times slower. Unlike the collation, the key distinguishes a no-break space from a
    space, and a ligature from its component letters.
    """
    lowered = lower(text)
    unaccented = translate(
        lowered, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    folded = replace(
        regexp_replace(unaccented, r"[\u0300-\u036f]", ""), lit("ß"), lit("ss")
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lowered).otherwise(folded)


def collation_normalizer(collation: str) -> Normalizer:
    """Return a normalizer for a Spark collation, such as UNICODE_CI_AI_RTRIM or UTF8_BINARY."""
    return lambda text: collate(text, collation)


def ignore_trailing_spaces(normalizer: Normalizer) -> Normalizer:
    """Wrap `normalizer` so that trailing spaces are trimmed first."""
    return lambda text: normalizer(rtrim(text))


def words(text: Column | str) -> Column:
    """Split text on whitespace into uppercase tokens, leaving punctuation attached."""
    return regexp_extract_all(upper(text), lit(f"[^{SPACE_CLASS}]+"), 0)


def join_nonblank(parts: Sequence[Column | str], separator: str = ", ") -> Column:
    """Concatenate the space-trimmed parts, skipping null and empty ones. Never returns null."""
    return concat_ws(separator, *[null_if_empty(trim(part)) for part in parts])


def shape(text: Column | str) -> Column:
    """Build a format mask: ASCII digits become 9, ASCII letters become A, the rest is unchanged."""
    masks = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return translate(text, string.digits + string.ascii_letters, masks)
