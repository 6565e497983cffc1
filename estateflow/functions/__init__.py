"""Column-expression building blocks (all native Spark, no Python UDFs)."""

from estateflow.functions.amounts import (  # re-exported for convenience
    clean_numeric,
    first_integer,
    parse_amount,
    parse_area,
    parse_lakh_range,
    parse_lakhs,
    parse_price_range,
    parse_size_range,
    parse_unit_price,
    to_number,
    truncate_to_int,
)
from estateflow.functions.dates import (
    date_key,
    fiscal_quarter,
    fiscal_year,
    format_millis,
    parse_possession,
    parse_posted,
    resolve_relative_time,
)
from estateflow.functions.labels import (
    accessibility_score,
    canonical_config,
    canonical_property_type,
    config_category_from_key,
    config_key_label,
    config_type_from_key,
    count_true,
    lookup_name,
    parse_bool_lenient,
    parse_bool_text,
    price_tier,
    status_name,
)
from estateflow.functions.text import (
    absolutize_url,
    rewrite_image_url,
    strip_html,
    strip_unicode,
    title_case,
    trim_spaces,
    trim_string_columns,
)

__all__ = [
    "absolutize_url", "accessibility_score", "canonical_config", "canonical_property_type",
    "clean_numeric", "config_category_from_key", "config_key_label", "config_type_from_key",
    "count_true", "date_key", "first_integer", "fiscal_quarter", "fiscal_year",
    "format_millis", "lookup_name", "parse_amount", "parse_area", "parse_bool_lenient",
    "parse_bool_text", "parse_lakh_range", "parse_lakhs", "parse_possession", "parse_posted",
    "parse_price_range", "parse_size_range", "parse_unit_price", "price_tier",
    "resolve_relative_time", "rewrite_image_url", "status_name", "strip_html",
    "strip_unicode", "title_case", "to_number", "trim_spaces", "trim_string_columns",
    "truncate_to_int",
]
