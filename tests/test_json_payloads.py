"""Scraped payloads and seller texts that are almost, or not quite, JSON.

All texts here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from estateflow.functions.json_text import is_json, quote_numbers
from estateflow.operators import nested
from estateflow.plans import scrape
from estateflow.sources.tables import TableStore
from estateflow.streaming import ingest
from tests import plain_rules as ref

TEXTS = [
    '[{"id":"1"}]', ' [1, -2.50e+3] \n', '{"a":"x\\"1\\\\"}', '"text"', "5", "null", "[]", None, "", " ",
    '[1][2]', '[1],[2]', '[1]],[[2]', '1],[2', '{"a":1},{"b":2}', '1,"b":2', '1},{"b":2', "{'a':1}", '[1] junk', '{1:2}',
    '[1 2]', '[1,]', '[{"a":1]}', '[01]', '{"a"', 'NaN1',
]


def _valid(text):
    try:
        json.loads(text)
    except (TypeError, ValueError):
        return False
    return True


def test_is_json_accepts_exactly_one_value(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", is_json(F.col("t")).alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == {t: _valid(t) for t in TEXTS}


def test_quote_numbers_keeps_spelling_and_strings(spark):
    long_text = "a1 \\\" " * 100_000
    texts = ['[25000000.5, 0.00001,17.410,-1E+5,{"a 1":"b: 2, \\"3","c":true,"d":null}]', f'["{long_text}",7]', "[]", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(quote_numbers(F.col("t"))).collect()]
    keep = {"parse_float": str, "parse_int": str}
    assert [g and json.loads(g) for g in got] == [t and json.loads(t, **keep) for t in texts]


def _files(spark, payloads):
    return spark.createDataFrame([(k, f"f{k}", p) for k, p in enumerate(payloads)], "file_id bigint, file_name string, payload string")


def test_payload_numbers_and_trailing_text(spark):
    good = ('[{"id":7,"property_information":{"price":25000000.5,"area":17.410},"coords":[0.00001,-1.50],'
            '"min_price":5,"is_active_property":true,"seller":[{"name":"A","isPaid":false},5]}]')
    rows, bad = scrape.parse_scrape_files(_files(spark, [good, '[{"id":"1"}][{"id":"2"}]', '[{"id":"1"}] more', "[]", "{}", '[{"id":1},]']))
    row, = rows.collect()
    assert [row[c] for c in ("id", "property_price", "property_area", "latitude", "longitude", "min_price", "is_active_property",
                             "seller_name", "seller_is_paid")] == ["7", "25000000.5", "17.410", "0.00001", "-1.50", 5, "true", "A", "false"]
    assert sorted(r["file_id"] for r in bad.collect()) == [1, 2, 4, 5]


@pytest.mark.parametrize("text", [
    '[{"name":"A","type":"B"},5]', '{"name":"A","phone":{"partialValue":"9"},"isPaid":true}', "{'name':'A'}", '[{"name":"A"}] junk',
    '[5,{"name":"A"}]', '[[{"name":"A"}]]', '["{\\"name\\":\\"A\\"}"]', "[]", "A", "", None])
def test_seller_texts(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(*[c.alias(n) for n, c in nested.seller_fields(F.col("t")).items()]).first()
    assert tuple(row) == ref.seller(text)


def test_two_streams_fill_one_table(spark, scratch):
    store = TableStore(spark, f"{scratch}/two-streams")
    for n in (1, 2, 2):
        source = f"{scratch}/two-streams-source{n}"
        files = _files(spark, [f'[{{"id":"{n}"}}]']).select(
            "file_id", "file_name", F.lit("2025-01-01").cast("timestamp_ntz").alias("fetched_at"), "payload")
        files.write.mode("ignore").parquet(source)
        stream = ingest.read_stream(spark, source, ingest.SCRAPE_FILE_SCHEMA)
        ingest.run_to_end(ingest.ingest_scrape_files(stream, store, f"{scratch}/two-streams-progress{n}"))
    assert sorted(r["id"] for r in store.read("scraped_listings").collect()) == ["1", "2"]
