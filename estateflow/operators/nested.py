"""Reshaping of nested listing documents, entirely in higher-order column
expressions (``transform``, ``filter``, ``get``), so each document is handled
inside one projection with no shuffle and no Python."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateflow import schemas
from estateflow.functions.json_text import is_json
from estateflow.functions.labels import config_key_label
from estateflow.functions.text import absolutize_url, rewrite_image_url

# Feature labels looked up for the three feature columns.
FEATURE_LABELS = {
    "avg_price_per_sqft": "Avg. Price",
    "possession_date": "Possession Starts",
    "size_range": "Sizes",
}
SOCIETY_AMENITIES_KEY = "society_amenities"
DEFAULT_BATHROOMS = 2


def first_feature(features: Column, label: str) -> Column:
    """Description of the first feature whose label is exactly ``label``."""
    return F.get(F.filter(features, lambda f: f["label"] == F.lit(label)), 0)["description"]


def keyed_entries(blocks: Column, key_field: str, value_field: str) -> Column:
    """Each block's normalised key ``k`` and value ``v``; NULL keys are skipped
    and an absent list gives an empty one."""
    kept = F.filter(F.coalesce(blocks, F.array()),
                    lambda b: b.isNotNull() & b[key_field].isNotNull())
    return F.transform(kept, lambda b: F.struct(config_key_label(b[key_field]).alias("k"),
                                                b[value_field].alias("v")))


def keyed_map(entries: Column, value_type: str) -> Column:
    """Map from the keys of :func:`keyed_entries` to their values; the last
    duplicate wins and keys keep the order of their first occurrence.

    The entries are read once per key, so they should be a column of an earlier
    step rather than an expression.
    """
    keys = F.array_distinct(F.transform(entries, lambda e: e["k"]))
    values = F.transform(keys, lambda k: F.element_at(F.filter(entries, lambda e: e["k"] == k), -1)["v"])
    return F.map_from_arrays(keys, values).cast(f"map<string,{value_type}>")


def parse_seller(seller_text: Column) -> Column:
    """The seller of the JSON text as a struct: the first of a list, the object
    itself, else NULL."""
    # An object, or a list that begins with one.
    shaped = seller_text.rlike(r"^[ \t\r\n]*(\[[ \t\r\n]*)?\{")
    first = F.coalesce(F.get_json_object(seller_text, "$[0]"), seller_text)
    return F.when(shaped & is_json(seller_text), F.from_json(first, schemas.SELLER))


def seller_fields(seller_text: Column, parsed: Column | None = None) -> dict[str, Column]:
    """Seller name, type, masked phone and paid flag from the seller JSON text,
    or from the ``parsed`` seller where it was read before."""
    s = parse_seller(seller_text) if parsed is None else parsed
    return {
        "seller_name": s["name"],
        "seller_type": s["type"],
        "seller_phone": s["phone"]["partialValue"],
        "seller_is_paid": s["isPaid"],
    }


def scalar_columns(doc: Column | None = None, bathrooms: Column | None = None) -> dict[str, Column]:
    """The 35 scalar fields of a flat listing, from a listing document.

    ``doc`` is a struct column holding the document; by default its fields are
    the top-level columns. ``bathrooms`` defaults to the document's own text.
    """
    def field(name: str) -> Column:
        return F.col(name) if doc is None else doc[name]

    poly = field("polygons_hash")
    info = field("property_information")
    coords = field("coords")
    features = field("features")
    out: dict[str, Column] = {
        n: field(n) for n in [
            "id", "name", "subtitle", "description", "posted_date", "is_active_property",
            "is_most_contacted", "price_display_value", "emi", "from_url"]
    }
    out.update({
        "address": field("address")["address"],
        "long_address": field("address")["longAddress"],
        "city": poly["city"]["name"],
        "locality": poly["locality"]["name"],
        "region": poly["region"]["name"],
        "state": poly["state"]["name"],
        "latitude": F.get(coords, 0),
        "longitude": F.get(coords, 1),
        "currency": field("currency"),
        "property_area": info["area"],
        "property_price": info["price"],
        "bedrooms": info["bedrooms"],
    })
    out.update({c: first_feature(features, label) for c, label in FEATURE_LABELS.items()})
    out.update(seller_fields(field("seller")))
    out.update({
        "brochure_url": field("details")["brochure"]["pdf"],
        "image_url": rewrite_image_url(field("image_url")),
        "url": absolutize_url(field("url")),
        "min_price": field("min_price").cast("bigint"),
        "max_price": field("max_price").cast("bigint"),
        "bathrooms": info["bathrooms"] if bathrooms is None else bathrooms,
    })
    return {c: out[c] for c in schemas.FLAT_SCALARS}


def labelled_entries(doc: Column | None = None) -> dict[str, Column]:
    """The labelled configurations and amenity blocks of a listing document."""
    details = F.col("details") if doc is None else doc["details"]
    return {"configurations": keyed_entries(details["config"]["propertyConfig"], "label", "range"),
            "amenities": keyed_entries(details["amenities"], "type", "data")}


def nested_columns(doc: Column | None = None, entries: dict[str, Column] | None = None) -> dict[str, Column]:
    """The four nested fields of a flat listing; ``entries`` are its
    :func:`labelled_entries` where they were read before."""
    entries = entries or labelled_entries(doc)

    def field(name: str) -> Column:
        return F.col(name) if doc is None else doc[name]

    places = F.transform(
        F.coalesce(field("near_by_places"), F.array()),
        lambda p: F.when(p.isNotNull(), F.struct(
            p["establishmentType"].alias("type"), p["name"].alias("name"),
            p["distance"].alias("distance_km"), p["duration"].alias("travel_time_min"))),
    )
    return {
        "configurations": keyed_map(entries["configurations"], "string"),
        "tags": F.struct(F.coalesce(field("property_tags"), F.array().cast("array<string>")).alias("all")),
        "amenities": keyed_map(entries["amenities"], "array<string>"),
        "nearby_places": places.cast(schemas.FLAT_LISTING["nearby_places"].dataType),
    }


def flatten_listings(raw: DataFrame, keep: Sequence[str] = (), doc: Column | None = None) -> DataFrame:
    """Raw listing documents to flat listings: 35 scalar and 4 nested columns,
    followed by the ``keep`` columns passed through unchanged. The seller text
    and the labelled entries are read in a step of their own, once for all the
    fields that need them."""
    seller = F.col("seller") if doc is None else doc["seller"]
    entries = labelled_entries(doc)
    read = raw.withColumns({"_seller": parse_seller(seller), **{f"_{n}": c for n, c in entries.items()}})
    cols = {**scalar_columns(doc), **seller_fields(seller, F.col("_seller")),
            **nested_columns(doc, {n: F.col(f"_{n}") for n in entries})}
    return read.select(*[c.alias(n) for n, c in cols.items()], *keep)


def bronze_parent(flat: DataFrame, keep: Sequence[str] = (),
                  bathrooms: int | None = DEFAULT_BATHROOMS) -> DataFrame:
    """The 35-column bronze parent: nested columns dropped and ``bathrooms``
    set to a constant on every row (``None`` keeps the listing's own value)."""
    bath = F.lit(bathrooms).cast("int") if bathrooms is not None else F.col("bathrooms").try_cast("int")
    return flat.select(*[bath.alias(c) if c == "bathrooms" else F.col(c) for c in schemas.FLAT_SCALARS], *keep)


def unpivot_configs(flat: DataFrame) -> DataFrame:
    """One row per configuration entry with a range: (id, config_type, price_range)."""
    return (flat.select("id", F.explode("configurations").alias("config_type", "price_range"))
            .filter(F.col("price_range").isNotNull()))


def explode_tags(flat: DataFrame) -> DataFrame:
    """One row per tag, NULL tags included; an empty list gives none."""
    return flat.select("id", F.explode("tags.all").alias("tag"))


def explode_amenities(flat: DataFrame, key: str = SOCIETY_AMENITIES_KEY) -> DataFrame:
    """One row per entry of one amenity block (society amenities by default)."""
    return flat.select("id", F.explode(F.try_element_at("amenities", F.lit(key))).alias("amenity"))


def explode_places(flat: DataFrame) -> DataFrame:
    """One row per nearby place, fields still text."""
    return flat.select(
        "id", F.inline("nearby_places").alias("place_type", "place_name", "distance_km", "travel_time_min"))


def pick_media(raw: DataFrame, doc: Column | None = None) -> DataFrame:
    """Main and floor-plan picture: first image of the last non-empty block of
    type ``property`` (resp. ``floorPlan``)."""
    images = (F.col("details") if doc is None else doc["details"])["images"]

    def last_block_image(kind: str) -> Column:
        blocks = F.filter(images, lambda b: (b["type"] == F.lit(kind)) & (F.size(b["images"]) > 0))
        return F.get(F.get(F.reverse(blocks), 0)["images"], 0)["src"]

    ident = F.col("id") if doc is None else doc["id"]
    return raw.select(ident.alias("id"), last_block_image("property").alias("main_image_url"),
                      last_block_image("floorPlan").alias("floorplan_image_url"))


def config_wide(flat: DataFrame, labels: Sequence[str]) -> DataFrame:
    """One ``config_<label>_range`` column per configuration key."""
    return flat.select("id", *[F.try_element_at("configurations", F.lit(lab)).alias(f"config_{lab}_range")
                               for lab in labels])
