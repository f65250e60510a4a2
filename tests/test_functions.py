from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tests.builders import at, make_df
from trafficsift.functions.addresses import ipv4_number
from trafficsift.functions.agents import agent_family, agent_key
from trafficsift.functions.csv_lines import csv_fields
from trafficsift.functions.flags import coerce_flag
from trafficsift.functions.times import utc_date
from trafficsift.functions.urls import page_number, page_path, path_template


def assert_function_results(spark, function, expected, spark_type="string"):
    df = make_df(spark, enumerate(expected), f"place int, value {spark_type}")
    results = df.select("place", function(F.col("value"))).collect()
    assert dict(zip(expected, (result for _, result in sorted(results)))) == expected


def test_agent_key_lowercases_and_trims_only_spaces(spark):
    assert_function_results(
        spark, agent_key, {" É b ": "é b", "\tA\u00a0": "\ta\u00a0", "  ": "", None: ""}
    )


def test_agent_key_handles_unicode_special_casing(spark):
    assert_function_results(
        spark, agent_key, {agent: agent.lower() for agent in ("İbot", "ΑΣ bot")}
    )


def test_agent_family_masks_tokens_containing_digits(spark):
    assert_function_results(
        spark,
        agent_family,
        {" Tool/2.10 (x64)": "tool/#.# (#)", "é1a_b": "é#_b", "a": "a"},
    )


def test_ipv4_number_parses_only_plain_ipv4_addresses(spark):
    valid = {"0.0.0.0": 0, "1.2.3.4": 16909060, "001.02.003.4": 16909060}
    invalid = [
        "1.2.3",
        "1.2.3.256",
        "0001.2.3.4",
        " 1.2.3.4",
        "1.2.3.4:80",
        "1.2.3.4\n",
        "::1",
        None,
    ]
    assert_function_results(
        spark,
        ipv4_number,
        valid | {"255.255.255.255": 2**32 - 1} | dict.fromkeys(invalid),
    )


def test_url_parsing(spark):
    assert_function_results(
        spark, page_path, {"/a?b#c": "/a", "/a#b?c": "/a", "?x": "", None: None}
    )
    assert_function_results(spark, path_template, {"/p/12/x345": "/p/0/x0", "/٣": "/٣"})
    unmatched_urls = [
        "/Product/1",
        "/product/1/",
        "/product/1234567890",
        "/x?/product/1",
        "/product/1\n",
    ]
    assert_function_results(
        spark, page_number, {"/product/007?x=1": 7} | dict.fromkeys(unmatched_urls)
    )


def test_csv_fields_parses_strictly(spark):
    long_field = '"' + 'a""' * 30_000 + '"'
    # Synthetic lines with deliberately malformed quoting.
    malformed = ['a"b,c', '"a,b', '"a"b,c', ' "a",b', '"a" ,b', '"']
    expected = {
        'a,"b, ""c""", d \r': ["a", 'b, "c"', " d "],
        ',"",': ["", "", ""],
        "": [""],
        "a\r\r": ["a\r"],
        '""""': ['"'],
        long_field: ['a"' * 30_000],
    }
    assert_function_results(spark, csv_fields, expected | dict.fromkeys(malformed))


@pytest.mark.parametrize(
    ("spark_type", "yes", "others"),
    [
        ("boolean", True, [False]),
        ("int", 1, [0, 2]),
        ("string", "true", ["TRUE", "1", " true"]),
    ],
)
def test_coerce_flag_accepts_one_true_value_per_type(spark, spark_type, yes, others):
    data_type = DataType.fromDDL(spark_type)
    expected = {yes: True} | dict.fromkeys([*others, None], False)
    assert_function_results(
        spark, lambda flag: coerce_flag(flag, data_type), expected, spark_type
    )


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        at(-1e-6): date(2024, 1, 28),
        at(0): date(2024, 1, 29),
        at(-at(0).timestamp() - 0.5): date(1969, 12, 31),
    }
    assert_function_results(spark, utc_date, expected, "timestamp")
