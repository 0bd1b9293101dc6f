"""Column expressions: lenient parsing, text cleaning and label mapping.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Removes leading and trailing white space (any \\s character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: str | Column) -> Column:
    """Text to double; '?', '' and anything not a plain decimal become NULL."""
    s = strip_spaces(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def parse_timestamp_ntz(c: str | Column, fmt: str) -> Column:
    """Text to timestamp without time zone; NULL when it does not match ``fmt``.

    ``try_to_timestamp`` decides validity (impossible dates and other layouts give
    NULL), and the wall-clock value is then read without any time zone.
    """
    c = _col(c)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def parse_day_month_year_time(date: str | Column, time: str | Column) -> Column:
    """Day/month/four-digit-year date plus HH:mm:ss time as timestamp_ntz."""
    date, time = _col(date), _col(time)
    shaped = date.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") & time.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    text = F.concat(date, F.lit(" "), time)
    return F.when(shaped, parse_timestamp_ntz(text, "d/M/yyyy HH:mm:ss"))


def parse_iso_timestamp(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as timestamp_ntz; any other form gives NULL."""
    c = _col(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(shaped, parse_timestamp_ntz(c, "yyyy-MM-dd HH:mm:ss"))


def time_of_day(ts: str | Column) -> Column:
    """The 'HH:mm:ss' part of a timestamp."""
    return F.substring(_col(ts).cast("string"), 12, 8)  # formatting would go through the session's time zone


def _utf8_char(code: Column) -> Column:
    """The character of a decimal code point, built from its UTF-8 bytes."""
    n = code.cast("int")

    def byte(v: Column) -> Column:
        return F.lpad(F.hex(v), 2, "0")

    def cont(shift: int) -> Column:
        return byte(F.lit(128) + (F.shiftright(n, shift).bitwiseAND(F.lit(63))))

    hexed = (
        F.when(n < 128, byte(n))
        .when(n < 2048, F.concat(byte(F.lit(192) + F.shiftright(n, 6)), cont(0)))
        .when(n < 65536, F.concat(byte(F.lit(224) + F.shiftright(n, 12)), cont(6), cont(0)))
        .when(n < 1114112, F.concat(byte(F.lit(240) + F.shiftright(n, 18)), cont(12), cont(6), cont(0)))
    )
    return F.decode(F.unhex(hexed), "UTF-8")


def decode_entities(c: str | Column) -> Column:
    """Decodes &lt; &gt; &quot; &apos; &amp; and decimal &#n; references in one pass.

    What a reference decodes to is never decoded again. References to surrogates
    or beyond the last code point stay as written; leading zeros do not matter.
    """
    s, reference = _col(c), "&(?:lt|gt|quot|apos|amp|#[0-9]+);"

    def char(ref: Column) -> Column:
        digits = F.regexp_replace(F.regexp_extract(ref, "^&#0*([0-9]+);$", 1), "^0+(?=.)", "")
        code = F.when((F.length(digits) > 0) & (F.length(digits) <= 7), digits).cast("int")
        named = F.when(ref == "&lt;", "<").when(ref == "&gt;", ">").when(ref == "&quot;", '"') \
            .when(ref == "&apos;", "'").when(ref == "&amp;", "&")
        return F.coalesce(named, F.when(~code.between(0xD800, 0xDFFF), _utf8_char(code)), ref)

    chars = F.transform(F.regexp_extract_all(s, F.lit(reference), F.lit(0)), char)
    parts = F.zip_with(F.split(s, reference, -1), chars, lambda text, own: F.concat(text, F.coalesce(own, F.lit(""))))
    return F.when(F.contains(s, F.lit("&")), F.array_join(parts, "")).otherwise(s)


def clean_text(c: str | Column) -> Column:
    """Deletes U+0003, collapses every run of white space to one space, trims."""
    c = F.translate(_col(c), "\u0003", "")
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def split_words(c: str | Column) -> Column:
    """Pieces of the text between single spaces; empty pieces are kept."""
    return F.split(_col(c), " ", -1)


def binarize_label(c: str | Column, keep: str = "normal", other: str = "attack") -> Column:
    """``keep`` for labels starting with ``keep`` (case-sensitive), else ``other``."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c.startswith(keep), F.lit(keep)).otherwise(F.lit(other))
