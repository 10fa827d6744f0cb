"""Parsers and value rules of the shop and market data, as native column expressions.

None of these needs a UDF: each is built from Spark SQL functions so it stays
inside whole-stage code generation. Text that cannot be read becomes null
(``try_*`` functions), since ANSI mode would otherwise fail the whole job.
"""
from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size codes the shop puts at the end of a variant SKU, compared lower-cased.
SIZES = ("pp", "p", "m", "g", "gg", "xg", "un", "u", "36", "38", "40", "42", "44", "46")

# Portuguese month names as the market feed's loader looks them up; March is
# spelled without the cedilla, so an accented "março" finds nothing unless folded.
MONTHS = {
    "janeiro": "01", "fevereiro": "02", "marco": "03", "abril": "04",
    "maio": "05", "junho": "06", "julho": "07", "agosto": "08",
    "setembro": "09", "outubro": "10", "novembro": "11", "dezembro": "12",
}

# Precomposed Latin letters with diacritics and their base letters (lower case).
_BASE_LETTERS = {letter: unicodedata.normalize("NFD", letter)[0] for letter in map(chr, range(0xC0, 0x1F00))
                 if letter.islower() and "a" <= unicodedata.normalize("NFD", letter)[0] <= "z"}
_ACCENTED, _PLAIN = "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())

_ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal text such as ``189.90`` or ``1.000`` as ``decimal(p,s)``; unreadable text is null."""
    return _c(col).try_cast(f"decimal({precision},{scale})")


def parse_iso_timestamp(col: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with an optional fraction as ``timestamp_ntz``; anything else null."""
    c = _c(col)
    return F.when(c.rlike(_ISO_TS), c.try_cast("timestamp_ntz"))


def id_from_uri_tail(col: str | Column) -> Column:
    """Last path segment after trimming slashes: ``/api/v1/cliente/42/`` gives ``42``."""
    return F.substring_index(F.btrim(_c(col), F.lit("/")), "/", -1)


def id_from_uri_regex(col: str | Column, resource: str = "produto") -> Column:
    """Digits right after the first ``/<resource>/`` as a bigint, else null."""
    c = _c(col)
    marker = f"/{resource}/"
    at = F.instr(c, marker)
    tail = F.substring(c, at + len(marker), 1 << 30)
    digits = F.regexp_extract(tail, r"^(\d+)", 1)
    return F.when(at > 0, F.nullif(digits, F.lit("")).try_cast("bigint"))


def category_first_word(col: str | Column) -> Column:
    """First run of non-whitespace characters (Unicode-aware), case kept; null for a blank name."""
    word = F.regexp_extract(_c(col), r"(?U)^\s*(\S+)", 1)
    return F.nullif(word, F.lit(""))


def parse_brl(col: str | Column, strict: bool = False) -> Column:
    """Brazilian money text to ``decimal(18,2)``.

    Removes ``R$``, every dot and all whitespace (no-break spaces included), then
    turns the comma into the decimal point. ``R$ 1.234,56`` is 1234.56; a dotted
    decimal such as ``12.50`` therefore reads as 1250.00, as the shop's loader did.
    Empty text is null. Unreadable text is null, or, with ``strict``, fails the
    job (ANSI cast), as a load that must not silently lose amounts would want.
    """
    c = F.regexp_replace(_c(col), r"R\$", "")
    c = F.regexp_replace(c, r"\.", "")
    c = F.regexp_replace(c, r"(?U)\s+", "")
    c = F.nullif(F.regexp_replace(c, ",", "."), F.lit(""))
    return c.cast("decimal(18,2)") if strict else c.try_cast("decimal(18,2)")


def fold_accents(col: str | Column) -> Column:
    """Lower-cases and strips diacritics, both precomposed and combining marks."""
    lowered = F.lower(_c(col))
    return F.regexp_replace(F.translate(lowered, _ACCENTED, _PLAIN), r"\p{M}+", "")


def month_name_to_number(col: str | Column, fold: bool = False) -> Column:
    """Portuguese month name to ``"01"`` .. ``"12"``; unknown names are null."""
    key = fold_accents(col) if fold else F.lower(_c(col))
    lookup = F.create_map(*[F.lit(x) for kv in MONTHS.items() for x in kv])
    return F.try_element_at(lookup, key)


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Calendar date from year, month and day texts; null if a part is missing or the date does not exist."""
    y = _c(year).try_cast("int")
    m = _c(month).try_cast("int")
    d = _c(day).try_cast("int")
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(ok, text.try_cast("date"))


def sku_parts(col: str | Column, sizes: tuple[str, ...] = SIZES) -> Column:
    """Splits a SKU into ``struct(base, colour, size)`` by the shop's naming rule.

    Tokens are separated by ``-`` (empty tokens kept). Token 0 is the base. The
    first later token whose lower-cased form is a size code is the size
    (returned lower-cased); the tokens between base and size, joined by ``-``,
    are the colour, null when the size directly follows the base. Without a
    size, colour and size are null.
    """
    tokens = F.split(F.coalesce(_c(col), F.lit("")), "-", -1)
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1)))
    rest = F.when(F.size(tokens) > 1, rest).otherwise(F.array().cast("array<string>"))
    pos = F.array_position(F.transform(rest, lambda t: F.lower(t).isin(*sizes)), True)
    size = F.when(pos > 0, F.lower(F.get(rest, (pos - 1).cast("int"))))
    colour = F.when(pos > 1, F.array_join(F.slice(rest, F.lit(1), (pos - 1).cast("int")), "-"))
    return F.struct(
        F.get(tokens, 0).alias("base"),
        colour.alias("colour"),
        size.alias("size"),
    )
