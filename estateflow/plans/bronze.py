"""Bronze layer: scraped listing documents split into one parent and four
child tables linked by ``id``, fields still raw text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from estateflow.operators import nested
from estateflow.session import materialize, run_concurrently, spread
from estateflow.sources.tables import TableStore

BRONZE_TABLES = ["df_properties", "df_config", "df_tags", "df_amenities", "df_places"]


@dataclass
class BronzeTables:
    properties: DataFrame
    configs: DataFrame
    tags: DataFrame
    amenities: DataFrame
    places: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(BRONZE_TABLES, [self.properties, self.configs, self.tags,
                                        self.amenities, self.places]))


def bronze_tables(flat: DataFrame, keep: tuple[str, ...] = ()) -> BronzeTables:
    """The five bronze frames from flat listings (``keep`` columns stay on the parent)."""
    return BronzeTables(
        properties=nested.bronze_parent(flat, keep),
        configs=nested.unpivot_configs(flat),
        tags=nested.explode_tags(flat),
        amenities=nested.explode_amenities(flat),
        places=nested.explode_places(flat),
    )


def bronze_layer(raw: DataFrame, store: TableStore, keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Flatten once, then write the five bronze tables, each replacing its
    previous version. Returns the written tables as read back."""
    flat = materialize(nested.flatten_listings(spread(raw), keep))
    tables = bronze_tables(flat, keep).by_name()
    return run_concurrently({name: (lambda df=df, name=name: store.overwrite(name, df))
                             for name, df in tables.items()})


# Reference SQL (DuckDB, over a view named listing_docs) for the bronze child
# tables: what each job returns, stated independently of the Spark plan.
# Configuration and amenity keys are the lower-cased label with spaces as "_";
# when a key repeats, the last entry wins.
BRONZE_TAGS_SQL = """
SELECT id, unnest(property_tags) AS tag FROM listing_docs
"""

BRONZE_PLACES_SQL = """
SELECT id, p.establishmentType AS place_type, p.name AS place_name,
       p.distance AS distance_km, p.duration AS travel_time_min
FROM (SELECT id, unnest(near_by_places) AS p FROM listing_docs)
"""

BRONZE_AMENITIES_SQL = """
WITH blocks AS (
  SELECT id, list_filter(details.amenities,
           lambda b: b.type IS NOT NULL AND replace(lower(b.type), ' ', '_') = 'society_amenities') AS society
  FROM listing_docs
)
SELECT id, unnest(society[-1].data) AS amenity FROM blocks WHERE len(society) > 0
"""

BRONZE_CONFIGS_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS doc, id, details.config.propertyConfig AS cfg FROM listing_docs
), entries AS (
  SELECT doc, id, unnest(cfg) AS e, unnest(range(1, len(cfg) + 1)) AS pos FROM docs
), keyed AS (
  SELECT doc, id, replace(lower(e.label), ' ', '_') AS config_type, e.range AS price_range, pos
  FROM entries WHERE e IS NOT NULL AND e.label IS NOT NULL
), last_entry AS (
  SELECT *, row_number() OVER (PARTITION BY doc, config_type ORDER BY pos DESC) AS rn FROM keyed
)
SELECT id, config_type, price_range FROM last_entry WHERE rn = 1 AND price_range IS NOT NULL
"""

CONFIG_WIDE_SQL = """
WITH docs AS (SELECT id, list_filter(details.config.propertyConfig,
                 lambda e: e IS NOT NULL AND e.label IS NOT NULL) AS cfg FROM listing_docs)
SELECT id,
  list_filter(cfg, lambda e: replace(lower(e.label), ' ', '_') = '1_bhk_apartment')[-1].range
    AS config_1_bhk_apartment_range,
  list_filter(cfg, lambda e: replace(lower(e.label), ' ', '_') = '2_bhk_apartment')[-1].range
    AS config_2_bhk_apartment_range,
  list_filter(cfg, lambda e: replace(lower(e.label), ' ', '_') = '3_bhk_apartment')[-1].range
    AS config_3_bhk_apartment_range,
  list_filter(cfg, lambda e: replace(lower(e.label), ' ', '_') = 'studio_apartment')[-1].range
    AS config_studio_apartment_range
FROM docs
"""

PICK_MEDIA_URLS_SQL = """
SELECT id,
  list_filter(details.images, lambda b: b.type = 'property' AND len(b.images) > 0)[-1].images[1].src
    AS main_image_url,
  list_filter(details.images, lambda b: b.type = 'floorPlan' AND len(b.images) > 0)[-1].images[1].src
    AS floorplan_image_url
FROM listing_docs
"""

# Unicode white space in DuckDB regular expressions (the White_Space set plus
# the separators U+001C-U+001F), matching the Spark-side trimming.
WS_CLASS = r"[\t\n\x0b\f\r\x1c-\x1f\p{Zs}\x{85}\x{2028}\x{2029}]"

# The bronze parent of each document, with its scrape time and source file.
BRONZE_PROPERTIES_WITH_SOURCE_SQL = r"""
WITH s AS (
  SELECT *, CASE WHEN json_valid(seller) THEN
              CASE json_type(seller) WHEN 'ARRAY' THEN json_extract(seller, '$[0]')
                                     WHEN 'OBJECT' THEN json_extract(seller, '$') END END AS _seller
  FROM listing_docs
)
SELECT id, name, subtitle, description, posted_date, is_active_property, is_most_contacted,
  price_display_value, emi, from_url, address.address AS address, address.longAddress AS long_address,
  polygons_hash.city.name AS city, polygons_hash.locality.name AS locality,
  polygons_hash.region.name AS region, polygons_hash.state.name AS state,
  coords[1] AS latitude, coords[2] AS longitude, currency,
  property_information.area AS property_area, property_information.price AS property_price,
  property_information.bedrooms AS bedrooms,
  list_filter(features, lambda f: f.label = 'Avg. Price')[1].description AS avg_price_per_sqft,
  list_filter(features, lambda f: f.label = 'Possession Starts')[1].description AS possession_date,
  list_filter(features, lambda f: f.label = 'Sizes')[1].description AS size_range,
  json_extract_string(_seller, '$.name') AS seller_name, json_extract_string(_seller, '$.type') AS seller_type,
  json_extract_string(_seller, '$.phone.partialValue') AS seller_phone,
  json_extract_string(_seller, '$.isPaid') AS seller_is_paid,
  details.brochure.pdf AS brochure_url,
  CASE WHEN image_url = '' THEN NULL
       ELSE replace(replace(image_url, 'is1-2.housingcdn.com', 'housing-images.n7net.in'), '/version/', '/fs/')
  END AS image_url,
  CASE WHEN starts_with(url, '/') THEN 'https://housing.com' || url ELSE url END AS url,
  min_price, max_price, CAST(2 AS INTEGER) AS bathrooms, scraped_at, source_file
FROM s
"""

BRONZE_PROPERTIES_SQL = f"SELECT * EXCLUDE (scraped_at, source_file) FROM ({BRONZE_PROPERTIES_WITH_SOURCE_SQL})"


def _bronze_null_profile_sql() -> str:
    from estateflow import schemas
    from estateflow.operators.quality import null_profile_sql

    return null_profile_sql(BRONZE_PROPERTIES_SQL, schemas.FLAT_SCALARS)


# Reference SQL (DuckDB) of the NULL profile of the bronze parent table.
BRONZE_NULL_PROFILE_SQL = _bronze_null_profile_sql()


# Reference SQL (DuckDB) of the bronze load manifest: rows per bronze table.
BRONZE_LAYER_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in [
        ("df_properties", "SELECT * FROM listing_docs"), ("df_config", BRONZE_CONFIGS_SQL),
        ("df_tags", BRONZE_TAGS_SQL), ("df_amenities", BRONZE_AMENITIES_SQL), ("df_places", BRONZE_PLACES_SQL)])
