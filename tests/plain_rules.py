"""The listing rules restated in plain Python, row by row, as brute-force
checks for the Spark jobs. Slow and single-machine on purpose: it shares no
code with the library."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

UNITS = {"k": Decimal(10**3), "l": Decimal(10**5), "cr": Decimal(10**7)}


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _finite(v):
    return v if v is not None and math.isfinite(v) else None


def _float(s):
    try:
        return _finite(float(s))
    except (TypeError, ValueError):
        return None


def amount(t):
    if t is None:
        return None
    s = t.replace("₹", "").replace(",", "").strip()
    m = re.match(r"^([0-9.]+)\s*([KkLl]|[Cc]r)?", s)
    if not m:
        return _float(s) if "_" not in s else None
    num, unit = m.group(1), m.group(2)
    if unit is None:
        return _float(num)
    try:
        return _finite(float(Decimal(num) * UNITS[unit.lower()]))
    except InvalidOperation:
        return None


def price_range(t):
    if t is None:
        return None, None
    parts = t.split("-")
    if len(parts) != 2:
        return None, None
    return amount(parts[0]), amount(parts[1])


def lakhs(t):
    if t is None:
        return None
    s = t.strip()
    if "Cr" in s:
        try:
            return _finite(float(Decimal(s.replace("Cr", "").strip()) * 100))
        except InvalidOperation:
            return None
    if "L" in s:
        return _float(s.replace("L", ""))
    return None


def config_key(label: str) -> str:
    return label.lower().replace(" ", "_")


def keyed(blocks, key, value):
    out: dict = {}
    for b in blocks or []:
        if b is None or b[key] is None:
            continue
        out[config_key(b[key])] = b[value]
    return out


def seller(text):
    empty = (None, None, None, None)
    if text is None:
        return empty
    try:
        v = json.loads(text)
    except ValueError:
        return empty
    if isinstance(v, list):
        v = v[0] if v else None
    if not isinstance(v, dict):
        return empty
    paid = v.get("isPaid")
    paid = None if paid is None else (json.dumps(paid) if not isinstance(paid, str) else paid)
    phone = (v.get("phone") or {}).get("partialValue") if isinstance(v.get("phone"), dict) else None
    return v.get("name"), v.get("type"), phone, paid


def first_feature(features, label):
    for f in features or []:
        if f and f["label"] == label:
            return f["description"]
    return None


def bronze_parent(doc: dict) -> dict:
    def get(d, *path):
        for p in path:
            if d is None:
                return None
            d = d.get(p)
        return d

    coords = doc["coords"] or []
    image = doc["image_url"]
    image = None if image in (None, "") else image.replace("is1-2.housingcdn.com", "housing-images.n7net.in") \
        .replace("/version/", "/fs/")
    url = doc["url"]
    url = "https://housing.com" + url if url is not None and url.startswith("/") else url
    name, typ, phone, paid = seller(doc["seller"])
    return {
        **{k: doc[k] for k in ["id", "name", "subtitle", "description", "posted_date", "is_active_property",
                               "is_most_contacted", "price_display_value", "emi", "from_url"]},
        "address": get(doc, "address", "address"), "long_address": get(doc, "address", "longAddress"),
        "city": get(doc, "polygons_hash", "city", "name"), "locality": get(doc, "polygons_hash", "locality", "name"),
        "region": get(doc, "polygons_hash", "region", "name"), "state": get(doc, "polygons_hash", "state", "name"),
        "latitude": coords[0] if len(coords) > 0 else None, "longitude": coords[1] if len(coords) > 1 else None,
        "currency": doc["currency"],
        "property_area": get(doc, "property_information", "area"),
        "property_price": get(doc, "property_information", "price"),
        "bedrooms": get(doc, "property_information", "bedrooms"),
        "avg_price_per_sqft": first_feature(doc["features"], "Avg. Price"),
        "possession_date": first_feature(doc["features"], "Possession Starts"),
        "size_range": first_feature(doc["features"], "Sizes"),
        "seller_name": name, "seller_type": typ, "seller_phone": phone, "seller_is_paid": paid,
        "brochure_url": get(doc, "details", "brochure", "pdf"), "image_url": image, "url": url,
        "min_price": doc["min_price"], "max_price": doc["max_price"], "bathrooms": 2,
    }


def bronze_children(doc: dict) -> dict[str, list[tuple]]:
    details = doc["details"] or {}
    configs = keyed((details.get("config") or {}).get("propertyConfig"), "label", "range")
    amen = keyed(details.get("amenities"), "type", "data")
    return {
        "configs": [(doc["id"], k, v) for k, v in configs.items() if v is not None],
        "tags": [(doc["id"], t) for t in (doc["property_tags"] or [])],
        "amenities": [(doc["id"], a) for a in (amen.get("society_amenities") or [])],
        "places": [(doc["id"], None, None, None, None) if p is None else
                   (doc["id"], p["establishmentType"], p["name"], p["distance"], p["duration"])
                   for p in (doc["near_by_places"] or [])],
    }


def status_flags(tags: list[tuple]) -> dict:
    wanted = {"is_rera_approved": "RERA Approved", "is_new_booking": "New Booking",
              "is_under_construction": "Under Construction", "is_ready_to_move": "Ready to Move",
              "has_project_tag": "Project"}
    out: dict = {}
    for ident, tag in tags:
        flags = out.setdefault(ident, {k: False for k in wanted})
        t = tag.strip(" ") if tag is not None else None
        for k, v in wanted.items():
            flags[k] = flags[k] or t == v
    return out


def places_clean(places: list[tuple]) -> dict:
    out: dict = {}
    for ident, typ, name, dist, dur in places:
        t = typ.strip(" ").lower() if typ is not None else None
        n = name.strip(" ") if name is not None else None
        try:
            d = float(Decimal(dist.strip()).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")) if dist else None
        except InvalidOperation:
            d = None
        f = _float(dur)
        minutes = int(f) if f is not None else -1
        key = (ident, t, n, d)
        out[key] = max(out.get(key, -1), minutes) if key in out else minutes
    return out


def strip_all(s):
    return None if s is None else re.sub(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "", s)


def clean_numeric(t):
    if t is None:
        return None
    kept = re.sub(r"[^0-9.]", "", t)
    if not kept or kept.count(".") > 1:
        return None
    return _float(kept)


def lenient_flag(t):
    if t is None:
        return None
    s = strip_all(t).lower()
    return True if s in ("true", "yes", "1") else False if s in ("false", "no", "0") else None


def relative_time(t, anchor=dt.datetime(2021, 6, 12)):
    if t is None:
        return anchor
    words = t.split()
    if len(words) != 3 or words[2] != "ago" or not re.fullmatch(r"[+-]?[0-9]+", words[0]):
        return anchor
    n, unit = int(words[0]), words[1].lower()
    if unit.startswith("second"):
        return anchor - dt.timedelta(seconds=n)
    if unit.startswith("minute"):
        return anchor - dt.timedelta(minutes=n)
    if unit.startswith("hour"):
        return anchor - dt.timedelta(hours=n)
    if unit.startswith("day"):
        return anchor - dt.timedelta(days=n)
    if unit.startswith("month") or unit.startswith("year"):
        months = n if unit.startswith("month") else 12 * n
        total = anchor.year * 12 + anchor.month - 1 - months
        y, m = divmod(total, 12)
        m += 1
        last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
        return anchor.replace(year=y, month=m, day=min(anchor.day, last))
    return anchor


def staged_csv_records(content: bytes) -> list[list]:
    text = content.decode("iso-8859-1")
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True)
    out = list(reader)[1:]
    return [[None if v == "" else v for v in r] for r in out if r]
