"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from questline.functions import clean
from questline.functions.geo import clean_geo
from questline.functions.payload import with_payload_fields

# Payloads below are made up for the test.
PAYLOAD_CASES = [
    ("ios", '{"user_id":7}', "user_id", "7"),
    ("ios", '{"af_fid":"7"}', "user_id", ""),
    ("ios", '{"af_server_id":"s1"}', "server_id", "s1"),
    ("ios", '{"server_id":null,"af_server_id":"s1"}', "server_id", ""),
    ("ios", '{"af_ext":"{\\"login_method\\":\\"mail\\"}"}', "login_method", "mail"),
    ("ios", '{"af_ext":{"login_method":"mail"}}', "login_method", ""),
    ("android", '{"af_fid":"7","af_content":{"user_id":"8"}}', "user_id", "7"),
    ("android", '{"af_fid":null,"af_content":{"user_id":"8"}}', "user_id", ""),
    ("android", '{"af_content":{"user_id":"8"}}', "user_id", "8"),
    ("android", '{"af_content":"{\\"user_id\\":\\"8\\"}"}', "user_id", "8"),
    ("android", '{"af_content":{"af_extra_data":"{\\"server_name\\":\\"One\\"}"}}', "server_name", "One"),
    ("android", '{"af_content":"{\\"af_extra_data\\":\\"{\\\\\\"server_name\\\\\\":\\\\\\"Two\\\\\\"}\\"}"}', "server_name", "Two"),
    ("android", '{"af_content":{"af_extra_data":{"server_name":"One"}}}', "server_name", ""),
    ("android", '{"af_content":{"mobile_carrier":"x"}}', "mobile_carrier", ""),
    ("android", '{"af_content":"{\\"mobile_carrier\\":\\"x\\"}"}', "mobile_carrier", "x"),
    ("android", '{"af_content":5}', "user_id", ""),
    ("android", "{}", "server_id", ""),
    ("android", '{"af_login_method":"Ünïcode 龍"}', "login_method", "Ünïcode 龍"),
    ("ios", "{bad", "user_id", ""),
    ("ios", None, "user_id", ""),
    ("ios", "[1,2]", "user_id", ""),
    ("web", '{"af_fid":12345678901}', "user_id", "12345678901"),
    ("web", '{"af_fid":7.0}', "user_id", "7.0"),
    ("ios", '{"n":[-1, 2.5],"user_id": 1.50 }', "user_id", "1.50"),
    ("ios", '{"user_id":1e3}', "user_id", "1e3"),
    ("ios", '{"user_id":-12345678901234567890123}', "user_id", "-12345678901234567890123"),
    ("ios", '{"user_id":true}', "user_id", "true"),
    ("ios", '{"note":"5 \\"6\\" 7","user_id":"8"}', "user_id", "8"),
    ("android", '{"af_content":"{\\"user_id\\":1.50}"}', "user_id", "1.50"),
    ("android", '{"af_content":{"user_id":2.0}}', "user_id", "2.0"),
    ("ios", '{"user_id":7} more', "user_id", ""),
    ("ios", '{"user_id":7}]', "user_id", ""),
    ("ios", '{"user_id":7},{"user_id":8}', "user_id", ""),
    ("ios", '{"user_id":07}', "user_id", ""),
    ("ios", '{7:1,"user_id":8}', "user_id", ""),
    ("ios", '{"user_id":7,"user_id":8}', "user_id", ""),
    ("ios", '{"text":"' + 'long \\"7\\" ' * 20_000 + '","user_id":9.10}', "user_id", "9.10"),
]


@pytest.mark.parametrize("platform,payload,field,expected", PAYLOAD_CASES)
def test_payload_paths(spark, platform, payload, field, expected):
    rows = spark.createDataFrame([(platform, payload)], "platform string, event_value string")
    out = with_payload_fields(rows, (field,), F.col("platform")).first()
    assert out[field] == expected


def test_payload_parsed_once_without_python(spark):
    rows = spark.createDataFrame([("ios", '{"user_id":"1"}')], "platform string, event_value string")
    plan = with_payload_fields(rows, ("user_id", "server_id"), F.col("platform"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_filter_on_a_field_does_not_parse_again(spark):
    rows = spark.createDataFrame([("android", '{"af_fid":"1"}')], "platform string, event_value string")
    named = with_payload_fields(rows, ("user_id",), F.col("platform")).filter(F.col("user_id") != "")
    plan = named._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("event_value" in line for line in filters)


def test_carrier(spark):
    rows = spark.createDataFrame(
        [("VN MobiFone",), ("VN Other",), (None,), ("",), ("VN VINAPHONE",)], "carrier string"
    )
    got = [r[0] for r in rows.select(clean.normalize_carrier(F.col("carrier"))).collect()]
    assert got == ["mobifone", "vn other", "null", "", "vinaphone"]


def test_geo(spark, sf001):
    places = spark.read.parquet(f"{sf001}/places.parquet")
    rows = spark.createDataFrame(
        [
            ("VN", "Lam Djong Province", "NA"),
            ("VN", "Hanoi", "AU"),
            ("VN", "ZZ", "ZZ"),
            (None, None, None),
            ("Vietnam", "HN", "Asia"),
            ("NA", "LD", "EU"),
            ("UK", "TX", None),
            ("USA", None, "AS"),
        ],
        "country_code string, state string, region string",
    ).withColumn("i", F.monotonically_increasing_id())
    out = clean_geo(rows, places, region="region").orderBy("i").collect()
    assert [r.state for r in out] == ["Lam Dong", "Ha Noi", "unknown", None, "unknown", "unknown", "unknown", None]
    assert [r.country_code for r in out] == ["Viet Nam", "Viet Nam", "Viet Nam", None, "Viet Nam", "Namibia", "unknown", "USA"]
    assert [r.region for r in out] == ["North America", "Australia", "unknown", None, "Asia", "Europe", None, "Asia"]


def test_platform_rules(spark):
    rows = spark.createDataFrame(
        [("a", "", ""), ("a", "00000000-0000-0000-0000-000000000000", ""), ("", "00000000-0000-0000-0000-000000000000", None), (None, None, "v"), ("", "", "")],
        "advertising_id string, idfa string, idfv string",
    )
    got = [r[0] for r in rows.select(clean.platform_from_ids(F.col("advertising_id"), F.col("idfa"), F.col("idfv"))).collect()]
    assert got == ["android", "android", "ios", "ios", "other"]
    os_rows = spark.createDataFrame([(1,), (2,), (3,), (0,), (9,)], "os int")
    assert [r[0] for r in os_rows.select(clean.platform_from_os_type(F.col("os"))).collect()] == [
        "android", "ios", "web", "other", "other"
    ]


def test_vip_ladder(spark):
    ladder_a = [25000, 125000, 500000, 1500000]
    ladder_b = [25000, 125000, 416667, 833333]
    rows = spark.createDataFrame(
        [(416666, ladder_a), (416667, ladder_a), (500000, ladder_a), (416666, ladder_b), (416667, ladder_b), (500000, ladder_b), (-5, ladder_a), (10**9, None)],
        "total long, ladder array<long>",
    )
    got = [r[0] for r in rows.select(clean.vip_level(F.col("total"), F.col("ladder"))).collect()]
    assert got == [2, 2, 3, 2, 3, 3, 0, 0]


def test_fill_defaults_keeps_types(spark):
    rows = spark.createDataFrame(
        [(None, None, float("nan"), None), (-3, "", 1.5, None)], "n long, s string, d double, t timestamp_ntz"
    )
    out = clean.fill_defaults(rows)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in rows.schema]
    assert [tuple(r) for r in out.collect()] == [(0, "", 0.0, None), (-3, "", 1.5, None)]


def test_typed_cells(spark):
    rows = spark.createDataFrame([("12",), ("1,234",), ("N/A",), ("",), (None,), ("12.5",), ("-4",)], "c string")
    assert [r[0] for r in rows.select(clean.typed_cell(F.col("c"), "int")).collect()] == [12, None, None, None, None, None, -4]
    assert [r[0] for r in rows.select(clean.typed_cell(F.col("c"), "double")).collect()] == [12.0, None, None, None, None, 12.5, -4.0]
