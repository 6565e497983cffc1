"""Explicit schemas for every layer.

Listing documents are nested and loosely typed, so they are always read with
these schemas, never inferred: the layout of a table must not depend on the
data that happened to arrive. Leaves that need parsing later stay text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADDRESS = _struct(("address", S), ("longAddress", S))
NAMED = _struct(("name", S))
POLYGONS = _struct(("city", NAMED), ("locality", NAMED), ("region", NAMED), ("state", NAMED))
PROPERTY_INFORMATION = _struct(("area", S), ("price", S), ("bedrooms", S), ("bathrooms", S))
FEATURE = _struct(("label", S), ("description", S))
PROPERTY_CONFIG = _struct(("label", S), ("range", S))
AMENITY_BLOCK = _struct(("type", S), ("data", T.ArrayType(S)))
IMAGE_BLOCK = _struct(("type", S), ("images", T.ArrayType(_struct(("src", S)))))
DETAILS = _struct(
    ("config", _struct(("propertyConfig", T.ArrayType(PROPERTY_CONFIG)))),
    ("amenities", T.ArrayType(AMENITY_BLOCK)),
    ("images", T.ArrayType(IMAGE_BLOCK)),
    ("brochure", _struct(("pdf", S))),
)
NEARBY_PLACE_RAW = _struct(("establishmentType", S), ("name", S), ("distance", S), ("duration", S))

# Seller text holds a JSON list of sellers or one seller object; from_json with
# an array schema accepts both shapes (an object becomes a one-element list).
SELLER = _struct(("name", S), ("type", S), ("phone", _struct(("partialValue", S))), ("isPaid", S))

# One scraped listing document, as delivered by the scraper.
_RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", S), ("name", S), ("subtitle", S), ("description", S), ("posted_date", S),
    ("is_active_property", S), ("is_most_contacted", S), ("price_display_value", S),
    ("emi", S), ("from_url", S), ("address", ADDRESS), ("polygons_hash", POLYGONS),
    ("coords", T.ArrayType(S)), ("min_price", T.LongType()), ("max_price", T.LongType()),
    ("currency", S), ("image_url", S), ("url", S),
    ("property_information", PROPERTY_INFORMATION), ("features", T.ArrayType(FEATURE)),
    ("details", DETAILS), ("property_tags", T.ArrayType(S)), ("seller", S),
    ("near_by_places", T.ArrayType(NEARBY_PLACE_RAW)),
]
RAW_LISTING = _struct(*_RAW_FIELDS)

# The same document inside a raw scraped JSON file. Every scalar leaf is text,
# so JSON numbers and booleans keep their JSON spelling; the two bigint prices
# are cast afterwards so that a quoted number does not void the record.
RAW_PAYLOAD_DOC = _struct(
    *[(n, S if isinstance(t, T.LongType) else t) for n, t in _RAW_FIELDS]
)
RAW_PAYLOAD = T.ArrayType(RAW_PAYLOAD_DOC)

# The 35 scalar columns of a flat listing, in bronze order.
FLAT_SCALARS: list[str] = [
    "id", "name", "subtitle", "description", "posted_date", "is_active_property",
    "is_most_contacted", "price_display_value", "emi", "from_url", "address",
    "long_address", "city", "locality", "region", "state", "latitude", "longitude",
    "currency", "property_area", "property_price", "bedrooms", "avg_price_per_sqft",
    "possession_date", "size_range", "seller_name", "seller_type", "seller_phone",
    "seller_is_paid", "brochure_url", "image_url", "url", "min_price", "max_price",
    "bathrooms",
]
FLAT_NESTED: list[str] = ["configurations", "tags", "amenities", "nearby_places"]
FLAT_COLUMNS = FLAT_SCALARS + FLAT_NESTED

NEARBY_PLACE = _struct(("type", S), ("name", S), ("distance_km", S), ("travel_time_min", S))

FLAT_LISTING = T.StructType(
    [
        T.StructField(c, T.LongType() if c in ("min_price", "max_price") else S, True)
        for c in FLAT_SCALARS
    ]
    + [
        T.StructField("configurations", T.MapType(S, S), True),
        T.StructField("tags", _struct(("all", T.ArrayType(S))), True),
        T.StructField("amenities", T.MapType(S, T.ArrayType(S)), True),
        T.StructField("nearby_places", T.ArrayType(NEARBY_PLACE), True),
    ]
)

# Historical advert export: every column text, as read from CSV.
HISTORY_COLUMNS: list[str] = [
    "Property_id", "Property_Name", "Property_type", "Property_status", "Builder_name",
    "City_name", "Locality_Name", "Latitude", "Longitude", "Price_per_unit_area", "Price",
    "Size", "Posted_On", "No_of_BHK", "is_furnished", "is_plot", "is_RERA_registered",
    "is_Apartment", "is_ready_to_move", "is_commercial_Listing", "is_PentaHouse", "is_studio",
]
HISTORY_FLAGS: list[str] = HISTORY_COLUMNS[14:]
HISTORY_TEXT = _struct(*[(c, S) for c in HISTORY_COLUMNS])

# The twelve trend columns kept by the historical chain, in output order.
HISTORY_TREND_COLUMNS: list[str] = [
    "Property_id", "Locality_Name", "Latitude", "Longitude", "Price_per_unit_area",
    "Posted_On", "Property_type", "Property_status", "Size", "Price", "Builder_name",
    "City_name",
]


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def flat_schema(text: str) -> T.StructType:
    """A flat schema from ``name type, name type, ...`` (scalar types only),
    built without a running session."""
    fields = []
    for part in text.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name.strip()), True))
    return T.StructType(fields)


SILVER_PROPERTIES = flat_schema(
    "id string, name string, subtitle string, address string, long_address string, "
    "locality string, city string, region string, state string, currency string, emi string, "
    "url string, from_url string, brochure_url string, image_url string, seller_name string, "
    "seller_phone string, seller_type string, description_clean string, bedrooms int, "
    "bathrooms int, min_price bigint, max_price bigint, latitude double, longitude double, "
    "avg_price_per_sqft double, min_price_val double, max_price_val double, "
    "property_price double, property_area_sqft double, min_size double, max_size double, "
    "is_active_property boolean, is_most_contacted boolean, seller_is_paid boolean, "
    "posted_date timestamp_ntz, possession_date date"
)
SILVER_CONFIGURATIONS = flat_schema(
    "id string, config_type string, config_category string, min_price_lakhs double, "
    "max_price_lakhs double"
)
STATUS_FLAGS = [
    "is_rera_approved", "is_new_booking", "is_under_construction", "is_ready_to_move",
    "has_project_tag",
]
AMENITY_FLAGS = ["has_gated_community", "has_gym", "has_lift", "has_parking", "has_pool"]
SILVER_STATUS = flat_schema("id string, " + ", ".join(f"{c} boolean" for c in STATUS_FLAGS))
SILVER_AMENITIES = flat_schema("id string, " + ", ".join(f"{c} boolean" for c in AMENITY_FLAGS))
SILVER_PLACES = flat_schema(
    "id string, place_type string, place_name string, distance_km double, travel_time_min int"
)

DIM_DATE = flat_schema(
    "date_key int, full_date date, year int, quarter int, month int, month_name string, "
    "week int, day_of_month int, day_of_week int, day_name string, is_weekend boolean, "
    "is_holiday boolean, fiscal_year int, fiscal_quarter int"
)
DIM_CITY = flat_schema(
    "city_key bigint, city_name string, state_name string, region string, country string"
)
DIM_LOCALITY = flat_schema(
    "locality_key bigint, locality_name string, city_key bigint, latitude double, "
    "longitude double, area_type string, tier string"
)
DIM_PROPERTY_TYPE = flat_schema(
    "property_type_key bigint, property_type string, property_category string, is_luxury boolean"
)
DIM_PROPERTY_STATUS = flat_schema(
    "status_key bigint, status_name string, " + ", ".join(f"{c} boolean" for c in STATUS_FLAGS)
)
DIM_BUILDER = flat_schema(
    "builder_key bigint, builder_name string, builder_type string, phone string, "
    "is_verified boolean, is_paid_seller boolean, reputation_score int"
)
DIM_CONFIGURATION = flat_schema("config_key bigint, config_type string, config_category string")
DIM_AMENITIES = flat_schema(
    "amenity_key bigint, " + ", ".join(f"{c} boolean" for c in AMENITY_FLAGS)
    + ", amenity_score int"
)
FACT_LISTING_MEASURES = flat_schema(
    "property_id string, config_type string, date_key int, posted_date_key int, "
    "possession_date_key int, days_on_market int, currency string, is_active_property boolean, "
    "is_most_contacted boolean, min_price decimal(15,2), max_price decimal(15,2), "
    "avg_price decimal(15,2), price_per_sqft decimal(10,2), property_area_sqft decimal(10,2), "
    "min_size decimal(10,2), max_size decimal(10,2)"
)
FACT_PROPERTY_LISTINGS = flat_schema(
    "listing_key bigint, property_id string, date_key int, locality_key bigint, "
    "property_type_key bigint, status_key bigint, builder_key bigint, config_key bigint, "
    "amenity_key bigint, posted_date_key int, possession_date_key int, days_on_market int, "
    "listing_url string, image_url string, property_name string, currency string, "
    "is_active_property boolean, is_most_contacted boolean, min_price decimal(15,2), "
    "max_price decimal(15,2), avg_price decimal(15,2), price_per_sqft decimal(10,2), "
    "property_area_sqft decimal(10,2), min_size decimal(10,2), max_size decimal(10,2), "
    "created_timestamp timestamp_ntz, updated_timestamp timestamp_ntz"
)
FACT_NEARBY_PLACES = flat_schema(
    "property_id string, place_type string, place_name string, distance_km decimal(5,2), "
    "travel_time_min int, accessibility_score int"
)
