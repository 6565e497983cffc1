"""Text cleaning as native column expressions.

Two notions of white space are in use. Silver cleaning trims only the ASCII
space (Spark's ``trim``), so tabs and no-break spaces survive it. The
historical chain and the number parsers strip every Unicode white-space
character, which in Java regular expressions needs the ``(?U)`` flag; the
file and group separators U+001C to U+001F are added because text tools treat
them as white space too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estateflow.functions._util import ColumnLike, as_col

# Unicode white space: the White_Space property plus the separators U+001C-U+001F.
UNICODE_WS = r"[\s\x{1C}-\x{1F}]"
_LEADING_TRAILING_WS = rf"(?U)^{UNICODE_WS}+|{UNICODE_WS}+$"
_WS_RUN = rf"(?U){UNICODE_WS}+"

# Image hosts and path segment rewritten to the public mirror.
IMAGE_HOST_FROM = "is1-2.housingcdn.com"
IMAGE_HOST_TO = "housing-images.n7net.in"
IMAGE_PATH_FROM = "/version/"
IMAGE_PATH_TO = "/fs/"
# Origin prefixed to site-relative listing URLs.
SITE_ORIGIN = "https://housing.com"


def trim_spaces(c: ColumnLike) -> Column:
    """Trim leading and trailing U+0020 only."""
    return F.trim(as_col(c))


def strip_unicode(c: ColumnLike) -> Column:
    """Trim every kind of Unicode white space from both ends."""
    return F.regexp_replace(as_col(c), _LEADING_TRAILING_WS, "")


def collapse_whitespace(c: ColumnLike) -> Column:
    """Make each run of Unicode white space one ASCII space."""
    return F.regexp_replace(as_col(c), _WS_RUN, " ")


def title_case(c: ColumnLike) -> Column:
    """Per space-separated word: first character upper case, the rest lower."""
    return F.initcap(as_col(c))


def strip_html(c: ColumnLike) -> Column:
    """Delete tags that open and close on one line, collapse white space, trim.

    Entities such as ``&amp;`` and tags spanning a line break stay. No-break
    and other Unicode spaces are white space here, unlike in plain text columns.
    """
    no_tags = F.regexp_replace(as_col(c), r"<[^\n]*?>", "")
    return strip_unicode(collapse_whitespace(no_tags))


def rewrite_image_url(c: ColumnLike) -> Column:
    """Point image links at the public mirror; an empty link becomes NULL."""
    url = F.nullif(as_col(c), F.lit(""))
    url = F.replace(url, F.lit(IMAGE_HOST_FROM), F.lit(IMAGE_HOST_TO))
    return F.replace(url, F.lit(IMAGE_PATH_FROM), F.lit(IMAGE_PATH_TO))


def absolutize_url(c: ColumnLike, origin: str = SITE_ORIGIN) -> Column:
    """Prefix the site origin to links that start with ``/``."""
    url = as_col(c)
    return F.when(url.startswith("/"), F.concat(F.lit(origin), url)).otherwise(url)


def trim_string_columns(df, columns=None):
    """Trim U+0020 from every string column (or the listed ones) in one projection."""
    names = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({n: trim_spaces(n) for n in names})
