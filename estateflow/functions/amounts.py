"""Money, area and size parsing as native column expressions.

Listing prices are written for people: ``₹76.75 L - 1.44 Cr``, ``₹7.2 K/sq.ft``,
``1,25,000``. Units are K = 10^3, L (lakh) = 10^5 and Cr (crore) = 10^7 rupees.
Unit scaling is done in decimal arithmetic so that ``1.1 L`` is exactly 110000;
results are doubles. Malformed or non-finite numbers give NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estateflow.functions._util import ColumnLike, as_col
from estateflow.functions.text import strip_unicode

_DEC = "decimal(38,10)"
# A leading number, optional white space and an optional unit; the rest is ignored.
_LEADING_AMOUNT = r"(?U)^([0-9.]+)\s*([KkLl]|[Cc]r)?"
RUPEE = "₹"


def finite(c: Column) -> Column:
    """NULL for NaN and infinities. Spark orders NaN above every number,
    so one comparison excludes all three."""
    return F.when(F.abs(c) < F.lit(float("inf")), c)


# Casts also read suffixed and hexadecimal numbers such as 12d and 0x1p3.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_double(text: Column) -> Column:
    """Text in plain or exponent notation as a double; other text gives NULL."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def to_number(c: ColumnLike) -> Column:
    """Text as a double the way a lenient reader takes it: outer white space is
    ignored; unreadable or non-finite text gives NULL."""
    return finite(plain_double(strip_unicode(as_col(c))))


def _scaled(number_text: Column, factor: int) -> Column:
    scaled = F.try_multiply(number_text.try_cast(_DEC), F.lit(factor).cast("decimal(10,0)"))
    return scaled.cast("double")


def parse_amount(c: ColumnLike) -> Column:
    """Rupees from text such as ``₹76.75 L``, ``1.44 Cr``, ``7,250`` or ``-5``.

    The rupee sign and commas are dropped and the text trimmed. A leading
    number (digits and dots) may be followed by a unit K/k, L/l or Cr/cr;
    whatever follows is ignored. Text without a leading digit or dot is read
    as a plain number. Two dots in the number, or anything unreadable, is NULL.
    """
    s = strip_unicode(F.replace(F.replace(as_col(c), F.lit(RUPEE), F.lit("")), F.lit(","), F.lit("")))
    number = F.regexp_extract(s, _LEADING_AMOUNT, 1)
    unit = F.lower(F.regexp_extract(s, _LEADING_AMOUNT, 2))
    with_lead = (
        F.when(unit == "k", _scaled(number, 10**3))
        .when(unit == "l", _scaled(number, 10**5))
        .when(unit == "cr", _scaled(number, 10**7))
        .otherwise(number.try_cast("double"))
    )
    return F.when(s.rlike("^[0-9.]"), finite(with_lead)).otherwise(to_number(s))


def parse_unit_price(c: ColumnLike) -> Column:
    """Rupees per unit area from ``₹7.2 K/sq.ft``: the amount before the first ``/``."""
    return parse_amount(F.substring_index(as_col(c), "/", 1))


def parse_price_range(c: ColumnLike) -> tuple[Column, Column]:
    """(min, max) rupees from ``₹76.75 L - 1.44 Cr``.

    The text must split on ``-`` into exactly two parts, else both are NULL;
    each part is read with :func:`parse_amount` on its own, so in
    ``76 - 90 L`` the low end is 76 rupees.
    """
    parts = F.split(as_col(c), "-", -1)
    two = F.size(parts) == 2
    return (
        F.when(two, parse_amount(F.get(parts, 0))),
        F.when(two, parse_amount(F.get(parts, 1))),
    )


def parse_lakhs(c: ColumnLike) -> Column:
    """Lakhs from configuration prices: ``n Cr`` is 100 n, ``n L`` is n.

    Case-sensitive. Every ``Cr`` (or else every ``L``) is removed and the rest
    must be a plain number, so ``₹45 L``, ``45 Lakh`` and ``50 K`` are NULL.
    """
    s = strip_unicode(as_col(c))
    crore = strip_unicode(F.replace(s, F.lit("Cr"), F.lit("")))
    lakh = strip_unicode(F.replace(s, F.lit("L"), F.lit("")))
    return (
        F.when(s.contains("Cr"), finite(_scaled(crore, 100)))
        .when(s.contains("L"), finite(lakh.try_cast("double")))
    )


def parse_lakh_range(c: ColumnLike) -> tuple[Column, Column]:
    """(min, max) lakhs from ``76.75 L - 1.44 Cr``; with one part, max = min."""
    parts = F.split(as_col(c), "-", -1)
    low = parse_lakhs(F.get(parts, 0))
    high = F.when(F.size(parts) >= 2, parse_lakhs(F.get(parts, 1))).otherwise(low)
    return low, high


def parse_area(c: ColumnLike) -> Column:
    """Square feet from ``1066 sq.ft``: the first run of digits and dots.

    ``1,066 sq.ft`` therefore reads as 1; units are not converted.
    """
    return finite(F.regexp_extract(as_col(c), r"[0-9.]+", 0).try_cast("double"))


def parse_size_range(c: ColumnLike) -> tuple[Column, Column]:
    """(min, max) size from ``1066 - 1999 sq.ft.``; one value leaves max NULL."""
    parts = F.split(F.regexp_replace(as_col(c), r"sq\.ft\.?", ""), "-", -1)
    return to_number(F.get(parts, 0)), to_number(F.get(parts, 1))


def clean_numeric(c: ColumnLike) -> Column:
    """Keep only digits and dots: ``15,704 per sq ft`` is 15704, ``Rs. 500`` is
    0.5; empty, or more than one dot, is NULL."""
    kept = F.regexp_replace(as_col(c), r"[^0-9.]", "")
    dots = F.length(kept) - F.length(F.replace(kept, F.lit("."), F.lit("")))
    return F.when((F.length(kept) > 0) & (dots <= 1), finite(kept.try_cast("double")))


def first_integer(c: ColumnLike) -> Column:
    """The first run of digits as an integer: ``2.5 BHK`` is 2."""
    return F.nullif(F.regexp_extract(as_col(c), r"[0-9]+", 0), F.lit("")).try_cast("int")


def truncate_to_int(c: ColumnLike) -> Column:
    """A number written as text, truncated toward zero: ``2.5`` is 2."""
    return to_number(c).try_cast("int")


def _normalized_amount_text(c: Column) -> Column:
    return strip_unicode(F.replace(F.replace(c, F.lit(RUPEE), F.lit("")), F.lit(","), F.lit("")))


def _amount_from_parts(s: Column, number: Column, unit: Column) -> Column:
    with_lead = (
        F.when(unit == "k", _scaled(number, 10**3))
        .when(unit == "l", _scaled(number, 10**5))
        .when(unit == "cr", _scaled(number, 10**7))
        .otherwise(number.try_cast("double"))
    )
    return F.when(s.rlike("^[0-9.]"), finite(with_lead)).otherwise(finite(s.try_cast("double")))


def with_amounts(df, sources: dict[str, Column], keep_null: dict[str, Column] | None = None):
    """Add one :func:`parse_amount` column per source expression, in three
    projections (normalise, extract, value).

    Each stage's columns are used several times by the next, so Catalyst keeps
    the stages apart and every regular expression runs once per row; a single
    nested expression would repeat them in every branch. ``keep_null`` gives
    conditions under which a result must be NULL.
    """
    tmp = {n: (f"_amt_s_{n}", f"_amt_n_{n}", f"_amt_u_{n}") for n in sources}
    staged = df.withColumns({tmp[n][0]: _normalized_amount_text(c) for n, c in sources.items()})
    staged = staged.withColumns({
        **{tmp[n][1]: F.regexp_extract(F.col(tmp[n][0]), _LEADING_AMOUNT, 1) for n in sources},
        **{tmp[n][2]: F.lower(F.regexp_extract(F.col(tmp[n][0]), _LEADING_AMOUNT, 2)) for n in sources},
    })
    values = {}
    for n in sources:
        v = _amount_from_parts(F.col(tmp[n][0]), F.col(tmp[n][1]), F.col(tmp[n][2]))
        if keep_null and n in keep_null:
            v = F.when(~keep_null[n], v)
        values[n] = v
    return staged.withColumns(values).drop(*[t for names in tmp.values() for t in names])


def with_clean_numeric(df, columns: list[str]):
    """:func:`clean_numeric` over whole columns, staged so the kept text is
    computed once per value."""
    kept = {f"_kept_{c}": F.regexp_replace(F.col(c), r"[^0-9.]", "") for c in columns}
    staged = df.withColumns(kept)
    values = {}
    for c in columns:
        k = F.col(f"_kept_{c}")
        dots = F.length(k) - F.length(F.replace(k, F.lit("."), F.lit("")))
        values[f"_num_{c}"] = F.when((F.length(k) > 0) & (dots <= 1), k.try_cast("double"))
    staged = staged.withColumns(values)
    return staged.withColumns({c: finite(F.col(f"_num_{c}")) for c in columns}).drop(
        *kept, *values)


def with_numbers(df, sources: dict[str, Column], as_int: tuple[str, ...] = ()):
    """:func:`to_number` (or :func:`truncate_to_int` for names in ``as_int``)
    of several source expressions, staged: strip, cast, then the finiteness
    check on the cast column."""
    text_cols = {f"_txt_{n}": strip_unicode(c) for n, c in sources.items()}
    staged = df.withColumns(text_cols)
    staged = staged.withColumns({f"_dbl_{n}": plain_double(F.col(f"_txt_{n}")) for n in sources})
    out = {}
    for n in sources:
        v = finite(F.col(f"_dbl_{n}"))
        out[n] = v.try_cast("int") if n in as_int else v
    return staged.withColumns(out).drop(*text_cols, *[f"_dbl_{n}" for n in sources])
