"""Classification rules: configuration labels, tiers, status names, scores and
the normalised lookup keys used to resolve dimension members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estateflow.functions._util import ColumnLike, as_col
from estateflow.functions.text import strip_unicode

# Price tiers on the raw maximum price in rupees: over 1 crore, over 50 lakh, else.
TIER_1_ABOVE = 10_000_000
TIER_2_ABOVE = 5_000_000

# Place types with their own proximity scores (essential services, then leisure).
ESSENTIAL_PLACES = ["Hospital", "School", "Metro Station"]
LEISURE_PLACES = ["Mall", "Restaurant", "Bank"]

# Configuration categories folded into another property type before lookup.
INDEPENDENT_HOUSE_ALIASES = ["duplex", "triplex", "builder floor"]
LUXURY_APARTMENT_ALIASES = ["villament"]
UNKNOWN = "Unknown"


def price_tier(max_price: ColumnLike) -> Column:
    """``Tier 1`` over 10,000,000, ``Tier 2`` over 5,000,000, else (NULL included) ``Tier 3``."""
    p = as_col(max_price)
    return (
        F.when(p > TIER_1_ABOVE, F.lit("Tier 1"))
        .when(p > TIER_2_ABOVE, F.lit("Tier 2"))
        .otherwise(F.lit("Tier 3"))
    )


def status_name(under_construction: ColumnLike, ready_to_move: ColumnLike) -> Column:
    return (
        F.when(as_col(under_construction), F.lit("Under Construction"))
        .when(as_col(ready_to_move), F.lit("Ready to Move"))
        .otherwise(F.lit(UNKNOWN))
    )


def count_true(*flags: ColumnLike) -> Column:
    """Number of true flags; NULL counts as false."""
    total = F.lit(0)
    for f in flags:
        total = total + F.coalesce(as_col(f).cast("int"), F.lit(0))
    return total


def accessibility_score(place_type: ColumnLike, distance_km: ColumnLike,
                        ignore_case: bool = False) -> Column:
    """Proximity score of one nearby place; the first matching rule wins.

    Hospitals, schools and metro stations score 10 within 2 km and 8 within
    5 km; malls, restaurants and banks 7 within 3 km; otherwise 9 within 1 km,
    6 within 5 km, 4 within 10 km, else 2. Types compare case-sensitively
    unless ``ignore_case`` is set.
    """
    t = as_col(place_type)
    d = as_col(distance_km)
    if ignore_case:
        t = F.lower(t)
        essential = [x.lower() for x in ESSENTIAL_PLACES]
        leisure = [x.lower() for x in LEISURE_PLACES]
    else:
        essential, leisure = ESSENTIAL_PLACES, LEISURE_PLACES
    return (
        F.when(t.isin(essential) & (d <= 2), F.lit(10))
        .when(t.isin(essential) & (d <= 5), F.lit(8))
        .when(t.isin(leisure) & (d <= 3), F.lit(7))
        .when(d <= 1, F.lit(9))
        .when(d <= 5, F.lit(6))
        .when(d <= 10, F.lit(4))
        .otherwise(F.lit(2))
    )


def config_key_label(label: ColumnLike) -> Column:
    """Configuration map key: lower case, each space replaced by ``_``."""
    return F.replace(F.lower(as_col(label)), F.lit(" "), F.lit("_"))


def config_type_from_key(key: ColumnLike) -> Column:
    """``2.5_bhk_builder_floor`` gives ``2.5 BHK``; a leading ``studio`` gives
    ``Studio``; anything else ``Other``."""
    tokens = F.split(as_col(key), "_", -1)
    pos = F.array_position(tokens, "bhk")
    return (
        F.when(pos > 1, F.concat(F.get(tokens, (pos - 2).cast("int")), F.lit(" BHK")))
        .when(F.get(tokens, 0) == "studio", F.lit("Studio"))
        .otherwise(F.lit("Other"))
    )


def config_category_from_key(key: ColumnLike) -> Column:
    """Title-cased words after ``bhk`` (``Unknown`` when ``bhk`` is last), or
    after a leading ``studio`` (all words when nothing follows), else all words."""
    tokens = F.split(as_col(key), "_", -1)
    n = F.size(tokens)
    pos = F.array_position(tokens, "bhk")
    after_bhk = F.slice(tokens, (pos + 1).cast("int"), F.greatest(n - pos, F.lit(1)).cast("int"))
    after_studio = F.slice(tokens, 2, F.greatest(n - 1, F.lit(1)).cast("int"))
    words = (
        F.when(pos == n, F.lit(None).cast("array<string>"))
        .when(pos > 0, after_bhk)
        .when((F.get(tokens, 0) == "studio") & (n > 1), after_studio)
        .otherwise(tokens)
    )
    return F.when(pos == n, F.lit(UNKNOWN)).otherwise(F.initcap(F.array_join(words, " ")))


def lookup_name(c: ColumnLike) -> Column:
    """Normalised member name: NULL as ``Unknown``, trimmed of U+0020, upper case."""
    return F.upper(F.trim(F.coalesce(as_col(c), F.lit(UNKNOWN))))


def canonical_property_type(category: ColumnLike) -> Column:
    """Configuration category as a property type name: duplex, triplex and
    builder floor are independent houses, a villament a luxury apartment."""
    low = F.lower(F.coalesce(as_col(category), F.lit("")))
    mapped = (
        F.when(low.isin(INDEPENDENT_HOUSE_ALIASES), F.lit("independent house"))
        .when(low.isin(LUXURY_APARTMENT_ALIASES), F.lit("luxury apartment"))
        .otherwise(F.coalesce(as_col(category), F.lit(UNKNOWN)))
    )
    return F.upper(F.trim(mapped))


def canonical_config(config_type: ColumnLike) -> Column:
    """Configuration type as a dimension name: ``2.5 bhk`` gives ``2.5 BHK``
    (its digits and dots), anything containing ``studio`` gives ``1 BHK``."""
    t = F.coalesce(as_col(config_type), F.lit(""))
    mapped = (
        F.when(t.rlike(r"(?i)^[0-9]+([.][0-9]+)?\s*[-_]*bhk"),
               F.concat(F.regexp_replace(F.lower(t), r"[^0-9.]+", ""), F.lit(" BHK")))
        .when(F.lower(t).contains("studio"), F.lit("1 BHK"))
        .otherwise(F.coalesce(as_col(config_type), F.lit(UNKNOWN)))
    )
    return F.upper(F.trim(mapped))


def parse_bool_text(c: ColumnLike) -> Column:
    """``true``/``false`` in any case; booleans pass through; anything else NULL."""
    s = F.lower(as_col(c).cast("string"))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def parse_bool_lenient(c: ColumnLike) -> Column:
    """``true``/``yes``/``1`` and ``false``/``no``/``0``, trimmed, any case; else NULL."""
    s = F.lower(strip_unicode(as_col(c)))
    return F.when(s.isin("true", "yes", "1"), F.lit(True)).when(
        s.isin("false", "no", "0"), F.lit(False)
    )
