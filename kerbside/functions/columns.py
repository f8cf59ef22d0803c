"""Column expressions for parsing and normalising scraped listing text.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM. A value that does not
parse gives null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.config import SPLIT_SEED

# A whole text that reads as a plain decimal number (optional sign, optional
# fraction, optional exponent, surrounding blanks allowed).
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# A whole text that reads as an integer.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# A registration date written month/year, month with one or two digits.
MONTH_YEAR_PATTERN = r"^(\d{1,2})/(\d{4})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_number(col: Column | str) -> Column:
    """The whole text as a double, or null when it is not a number."""
    c = _c(col)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))


def to_integer(col: Column | str) -> Column:
    """The whole text as an integer, or null."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))


def first_token(col: Column | str) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.substring_index(_c(col), " ", 1)


def first_token_number(col: Column | str, decimal_comma: bool = True) -> Column:
    """First space-separated token as a number.

    With ``decimal_comma`` a comma is read as the decimal point (``6,5`` is
    6.5); without it a comma makes the token unreadable.
    """
    tok = first_token(col)
    if decimal_comma:
        tok = F.replace(tok, F.lit(","), F.lit("."))
    return to_number(tok)


def german_number(col: Column | str) -> Column:
    """German-formatted number: drop thousands dots, comma becomes the point,
    then read the first token (``1.234,5 g/km`` gives 1234.5)."""
    c = F.replace(F.replace(_c(col), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return to_number(first_token(c))


def scrubbed_number(col: Column | str) -> Column:
    """Keep only digits, comma, dot and minus; comma becomes the point."""
    c = F.regexp_replace(_c(col), r"[^0-9,.\-]", "")
    return to_number(F.replace(c, F.lit(","), F.lit(".")))


def registration_month(col: Column | str) -> Column:
    """Month (1-12) of a ``M/YYYY`` or ``MM/YYYY`` date, else null."""
    c = _c(col)
    m = F.regexp_extract(c, MONTH_YEAR_PATTERN, 1).try_cast("int")
    return F.when(c.rlike(MONTH_YEAR_PATTERN) & m.between(1, 12), m)


def registration_year(col: Column | str) -> Column:
    """Year of a ``M/YYYY`` date whose month is 1-12, else null."""
    c = _c(col)
    m = F.regexp_extract(c, MONTH_YEAR_PATTERN, 1).try_cast("int")
    y = F.regexp_extract(c, MONTH_YEAR_PATTERN, 2).try_cast("int")
    return F.when(c.rlike(MONTH_YEAR_PATTERN) & m.between(1, 12), y)


def name_key(col: Column | str) -> Column:
    """Matching key of a name: lower case, only ASCII a-z and 0-9; null gives ''."""
    return F.coalesce(F.regexp_replace(F.lower(_c(col)), "[^a-z0-9]", ""), F.lit(""))


def strip_parent_key(child_key: Column, parent_key: Column) -> Column:
    """Remove every occurrence of the parent key from the child key, unless the
    parent key is empty or nothing would remain."""
    stripped = F.replace(child_key, parent_key, F.lit(""))
    return F.when((parent_key == "") | (stripped == ""), child_key).otherwise(stripped)


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest
    (``mont-caron`` becomes ``Mont-Caron``); null stays null."""
    c = _c(col)
    chars = F.split(c, "(?!^)")
    return F.when(
        c.isNotNull(),
        F.array_join(
            F.transform(
                chars,
                lambda ch, i: F.when(
                    ch.rlike(r"^\p{L}$")
                    & ((i == 0) | ~F.coalesce(F.get(chars, i - 1), F.lit("")).rlike(r"^\p{L}$")),
                    F.upper(ch),
                ).otherwise(F.lower(ch)),
            ),
            "",
        ),
    )


def seeded_hash(col: Column | str, seed: int = SPLIT_SEED) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<value>'``: a reproducible random order
    that does not depend on partitioning and is the same in any SQL engine."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _c(col).cast("string")))


def clean_text(col: Column | str, strip_digits: bool = True) -> Column:
    """Normalise free text for term work: delete decimal digits, then every
    character that is not a letter, digit, underscore or white space, then
    lower-case. White space is kept as it is."""
    c = _c(col)
    if strip_digits:
        c = F.regexp_replace(c, r"\p{Nd}", "")
    c = F.regexp_replace(c, r"(?U)[^\p{L}\p{N}_\s]", "")
    return F.lower(c)


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimal places, halves away from zero."""
    return F.round(col, scale)
