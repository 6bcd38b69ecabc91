"""String rules as JVM-side column expressions.

Three different notions of white space are in play, and each is kept apart:

- The web client's ``String.prototype.trim`` decides whether a prompt is blank.
- Python's ``str.strip`` trims requested model names before catalog lookup.
- Unicode ``White_Space`` trims prompts and labels in the log analytics.

Spark's own ``trim`` removes only U+0020, so none of them uses it. Patterns end in ``\\z``: Java's
``$`` also matches before a final line terminator such as U+0085.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the web client's trim(): tab, LF, VT, FF, CR, space, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000 and U+FEFF.
CLIENT_TRIM_CLASS = (
    r"[\t\n\x{0B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}"
    r"\x{3000}\x{FEFF}]"
)

# Characters removed by Python's str.strip(): Unicode White_Space plus U+001C to U+001F.
PYTHON_STRIP_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

# Unicode White_Space.
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"


def _strip(col: Column, char_class: str) -> Column:
    # A run of blanks inside the text is entered only at its start, so long runs take linear time.
    return F.regexp_replace(col, f"^{char_class}++|(?<!{char_class}){char_class}++\\z", "")


def python_strip(col: Column) -> Column:
    """``str.strip()`` of Python: used for requested model names."""
    return _strip(col, PYTHON_STRIP_CLASS)


def white_space_trim(col: Column) -> Column:
    """Remove leading and trailing Unicode White_Space."""
    return _strip(col, WHITE_SPACE_CLASS)


def is_blank_prompt(col: Column) -> Column:
    """True when the web client would refuse the prompt: null, or only characters its trim removes."""
    return col.isNull() | col.rlike(f"^{CLIENT_TRIM_CLASS}*\\z")


def simple_lower(col: Column) -> Column:
    """Lower-case by Unicode simple case mapping, one code point to one code point.

    Spark's ``lower`` applies the full mapping, which differs in two places: U+0130 becomes two
    code points and a word-final capital sigma becomes the final form. Mapping those two first
    leaves the rest to ``lower``.
    """
    return F.lower(F.replace(F.replace(col, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ")))


def collapse_white_space(col: Column) -> Column:
    """Trim Unicode White_Space and collapse inner runs of it to a single space."""
    # Most runs are a single space already and are passed over.
    single = F.regexp_replace(col, f"(?! (?!{WHITE_SPACE_CLASS})){WHITE_SPACE_CLASS}++", " ")
    return F.btrim(single, F.lit(" "))


def code_points(col: Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.length(col).cast("bigint")


def null_or_empty(col: Column) -> Column:
    """True for null or ''."""
    return col.isNull() | (col == F.lit(""))
