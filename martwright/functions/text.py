"""Text normalisation that matches Python's `lower`, `split` and `title`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    when,
)

# Unicode whitespace, plus the four ASCII separators U+001C to U+001F.
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Cased since Unicode 14 to 16. Spark's case mappings cover these letters, but Java 17's regex classes don't.
_NEWER_UNICODE_CASED_CHARS = (
    r"\u10FC\u1C89\u1C8A\u2C2F\u2C5F\uA7C0-\uA7DC\uA7F2-\uA7F4\uAB69"
    r"\x{10570}-\x{105BC}\x{10780}\x{10783}-\x{107BA}\x{10D50}-\x{10D65}\x{10D70}-\x{10D85}"
    r"\x{1DF00}-\x{1DF09}\x{1DF0B}-\x{1DF2A}\x{1E030}-\x{1E06D}"
)
_CASED_CHARS = (
    r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}" + _NEWER_UNICODE_CASED_CHARS
)
_WORD_BREAK = "\t "


def lowercase(text: Column) -> Column:
    """Convert to Unicode lowercase, using the root collation so the result is locale-independent."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def squeeze_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace and collapse internal runs to a single space."""
    return trim(regexp_replace(text, _WHITE_SPACE + "+", " "))


def title_case(text: Column) -> Column:
    """Capitalise each letter that doesn't follow a cased letter: `d'oeste` becomes `D'Oeste`.

    `initcap` only treats spaces as word boundaries, so a temporary delimiter is inserted at the other
    boundaries. Existing tabs get one too, so they are never mistaken for the delimiter.
    """
    delimited = regexp_replace(
        text, rf"\t|[^ {_CASED_CHARS}](?=[{_CASED_CHARS}])", "$0" + _WORD_BREAK
    )
    return replace(initcap(delimited), lit(_WORD_BREAK))


def normalize_for_comparison(text: Column) -> Column:
    """Lowercase text and collapse whitespace for comparisons that ignore case and spacing."""
    return squeeze_whitespace(lowercase(text))


def clean_text(text: Column) -> Column:
    """Normalise and title-case text for storage in the warehouse. Blank text becomes '', and null stays null."""
    return title_case(normalize_for_comparison(text))


def concat_flag_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
