"""Tests for CSV validation, message parsing, topics and table maintenance. All malformed inputs are synthetic."""

import json
import logging
import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from repurchase import schemas
from repurchase.ingest import upkeep
from repurchase.ingest.messages import decode_payloads
from repurchase.ingest.queries import approx_heavy_keys
from repurchase.ingest.table_audit import KEY_COLUMNS, find_heavy_hitters
from repurchase.sources import export
from repurchase.sources.tables import read_table, small_table
from tests.support import (
    assert_same_rows,
    make_line,
    messages,
    collect_rows,
    run_sql,
    transactions,
)


def test_export_line_validation(spark):
    expected = {
        export.HEADER: "skipped",
        "": "skipped",
        " ": "bad_shape",
        "1,A,X,1,d,1.5,7": "bad_shape",
        "1,A,X,1,d,1.5,7,E,": "bad_shape",
        '1,A,"X,1,d,1.5,7,E': "bad_shape",
        '1,A,"X, ""Y""",1,d,1.5,7,E': "valid",
        '1,A,12" TIN,"1",d,"",7,E': "valid",
        '1,A,"' + 'x"",' * 50_000 + '",1,d,1.5,7,E': "valid",
        ",,, -2147483648 ,, +.5 ,,": "valid",
        **{
            f"1,A,X,{quantity},d,x,7,E": "bad_quantity"
            for quantity in ("", "1.0", "two", "2147483648", "1 1")
        },
        **{
            f"1,A,X,1,d,{price},7,E": "bad_price"
            for price in ("NaN", "Infinity", "2.5f", '"1,5"', ".", "9" * 400)
        },
    }
    lines_df = small_table(
        spark, [(text, text) for text in expected], schemas.EXPORT_LINE
    )
    assert (
        dict(
            collect_rows(
                export.parse_export_lines(lines_df).select("file_name", "verdict")
            )
        )
        == expected
    )


def decode_with_spark(spark, payloads) -> list[dict]:
    """Decode the payloads with Spark and return the truthy fields of each one."""
    decoded_df = (
        decode_payloads(messages(spark, payloads), ["topic_offset"])
        .orderBy("topic_offset")
        .drop("topic_offset")
    )
    return [
        {name: value for name, value in row.asDict().items() if value}
        for row in decoded_df.collect()
    ]


def test_payload_must_be_single_valid_json_object(spark):
    valid = b'{"invoice_no": "1", "quantity": 2}'
    malformed = [
        None,
        b"7",
        b'"x"',
        b"null",
        b"[" + valid + b"]",
        valid * 2,
        valid + b"}",
        valid + b" x",
    ]
    malformed += [
        valid.replace(b'"', b"'"),
        valid.replace(b"1", b"\xe9"),
        valid.replace(b"}", b",}"),
    ]
    malformed += [
        valid.replace(b"2", token)
        for token in (b"two", b"02", b"2.", b"{}}", b"{", b"[2", b"")
    ]
    malformed += [valid.replace(b"1", token) for token in (b"\\x", b"\\u12", b"a\nb")]
    malformed += [valid[:length] for length in range(len(valid))]
    assert dict(zip(malformed, decode_with_spark(spark, malformed))) == dict.fromkeys(
        malformed, {"malformed": True}
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    quantities = (
        '"3"',
        "3.0",
        "3e0",
        "2147483648",
        "true",
        "[3]",
        '{"a": 3}',
        "NaN",
        '""',
    )
    prices = ('"1.5"', '"NaN"', '"Infinity"', "false", "[1.5]", '""')
    fields = [
        *(f'"quantity": {value}' for value in quantities),
        *(f'"unit_price": {value}' for value in prices),
    ]
    payloads = [
        f'{{"invoice_no": "1", {field}, "country": "E"}}'.encode() for field in fields
    ]
    assert dict(zip(fields, decode_with_spark(spark, payloads))) == dict.fromkeys(
        fields, {"invoice_no": "1", "country": "E"}
    )


def test_string_fields_preserve_text_and_numeric_literals(spark):
    expected = {
        b" { } \n": {},
        b'{"customer_id":123456789.0,"invoice_no" : -1.50}': {
            "customer_id": "123456789.0",
            "invoice_no": "-1.50",
        },
        b'{"customer_id": 9007199254740993}\r\n': {"customer_id": "9007199254740993"},
        b'{"Country": "x", "other": {"country": 1}, "country": " nan "}': {
            "country": " nan "
        },
        rb'{"description": "\u00c9 \"country\": 5 }\\"}': {
            "description": 'É "country": 5 }\\'
        },
        json.dumps({"description": 'é"' * 50_000}).encode(): {
            "description": 'é"' * 50_000
        },
        b'{"unit_price": 2, "quantity": -2147483648}': {
            "unit_price": 2.0,
            "quantity": -(2**31),
        },
    }
    assert decode_with_spark(spark, expected) == list(expected.values())
    assert math.isnan(
        decode_with_spark(spark, [b'{"unit_price": NaN}'])[0]["unit_price"]
    )


def test_parser_handles_escapes_nesting_and_spoofed_sentinels(spark):
    expected = {
        rb'{"customer\u005fid": 12345678.0}': {"customer_id": "12345678.0"},
        b'{"unit_price":"NaN","old":{"unit_price":1}}': {},
        b'{"unit_price":"Infinity","old":{"unit_price":1}}': {},
        b'{"_end_of_payload":true,"invoice_no":"1"} junk': {"malformed": True},
        b'{"_end_of_payload":true,"_parse_error":"x","invoice_no":"1"}': {
            "invoice_no": "1"
        },
        b'{"invoice_no":"1","x":+INF}': {"malformed": True},
        b'{"customer_id":NaN}': {"customer_id": "NaN"},
    }
    assert decode_with_spark(spark, expected) == list(expected.values())
    assert math.isnan(
        decode_with_spark(spark, [rb'{"unit\u005fprice": NaN}'])[0]["unit_price"]
    )


def decode_with_python(text: str) -> tuple:
    class NumericLiteral(str):
        """The original text of a JSON number."""

    try:
        fields = json.loads(
            text,
            parse_int=NumericLiteral,
            parse_float=NumericLiteral,
            parse_constant=NumericLiteral,
        )
        values = {name: fields.get(name) for name in schemas.PAYLOAD.names}
    except (ValueError, AttributeError):
        return (None,) * 8 + (True,)
    quantity, price = (
        values[name] if isinstance(values[name], NumericLiteral) else ""
        for name in ("quantity", "unit_price")
    )
    values["quantity"] = (
        int(quantity)
        if quantity.lstrip("-").isdigit() and -(2**31) <= int(quantity) < 2**31
        else None
    )
    values["unit_price"] = (
        float(price) if price and not price.endswith("Infinity") else None
    )
    return *values.values(), False


def test_decoder_matches_python_reference_on_fuzzed_payloads(spark):
    rng = Random(3)
    scalars = r'0 -7 2147483648 1.50 -2e3 12345678.0 NaN -Infinity null "" "NaN" "3" "\"}" "é\u00e9\\"'.split()
    nested = ["true", "[1, {}]", '{"unit_price": 2, "country": 3}']
    keys = [*schemas.PAYLOAD.names, r"unit\u005fprice", r"c\u006funtry"]

    def generate_field() -> str:
        key, values = (
            (rng.choice(keys), scalars) if rng.random() < 0.8 else ("other", nested)
        )
        return f'"{key}"{rng.choice((":", ": ", " :  "))}{rng.choice(values)}'

    def mutate(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", *'{}[]",:\\ \n0-.x'])
            + text[position + rng.randrange(2) :]
        )

    payloads = [
        "{" + ", ".join(generate_field() for _ in range(rng.randrange(5))) + "}"
        for _ in range(4000)
    ]
    payloads += map(mutate, payloads * 3)
    decoded_df = decode_payloads(
        messages(spark, map(str.encode, payloads)), ["topic_offset"]
    )
    for offset, *fields in collect_rows(decoded_df):
        assert repr(tuple(fields)) == repr(
            decode_with_python(payloads[offset])
        ), payloads[offset]


@pytest.mark.parametrize("by_month", [False, True])
def test_merge_after_partial_merge_adds_no_duplicates(spark, tmp_path, by_month):
    existing = [make_line(invoice="1", price=math.nan)] * 2
    incoming = [make_line(invoice="2"), make_line(invoice="3", time=None)]
    if by_month:
        upkeep.copy_table(transactions(spark, existing), str(tmp_path))
    else:
        transactions(spark, existing).write.parquet(f"{tmp_path}/batch=0")
    assert (
        upkeep.merge_into_table(transactions(spark, incoming[:1]), str(tmp_path)) == 1
    )
    assert (
        upkeep.merge_into_table(
            transactions(spark, [*existing, *incoming, *incoming, (None,) * 9]),
            str(tmp_path),
        )
        == 1
    )
    expected = [
        *((*row, False) for row in existing),
        *((*row, True) for row in incoming),
    ]
    assert_same_rows(upkeep.read_merged_table(spark, str(tmp_path)), expected)


def test_repeated_compaction_overwrites_month_partitions(spark, tmp_path):
    rows = [
        make_line(time="2024-01-31 23:59"),
        make_line(time="2024-02-01 00:00"),
        make_line(time=None),
    ]
    for _ in range(2):
        upkeep.compact(transactions(spark, rows * 3), str(tmp_path))
    partitions = {path.name.split("=")[1] for path in tmp_path.glob("invoice_month=*")}
    assert partitions == {"2024-01", "2024-02", "undated"}
    assert_same_rows(read_table(spark, str(tmp_path), schemas.TRANSACTION), rows)


def assert_heavy_hitters(
    reported: list[tuple], exact_counts: Counter, row_count: int
) -> None:
    estimates = {(column, value): estimate for column, value, estimate in reported}
    assert len(estimates) == len(reported)
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * row_count and key[1] is not None
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            key[1] is not None
            and exact_counts[key] >= 0.003 * row_count
            and abs(estimate - exact_counts[key]) <= 0.001 * row_count
        )


def test_heavy_hitters_are_within_error_bounds(spark, large_shop):
    table = run_sql("FROM retail_transactions", large_shop)
    exact_counts = Counter(
        (name, value) for name in KEY_COLUMNS for value in table[name].to_pylist()
    )
    assert_heavy_hitters(
        collect_rows(approx_heavy_keys(spark, large_shop)), exact_counts, len(table)
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 333, "hot")
        .when(bucket < 338, "heavy")
        .when(bucket < 340, "light")
        .when(bucket > 400, F.hex("id"))
    )
    df = spark.range(200_000, numPartitions=7).select(key.alias("key"))
    exact_counts = Counter(("key", value) for (value,) in collect_rows(df))
    assert_heavy_hitters(
        collect_rows(find_heavy_hitters(df, ("key",))), exact_counts, 200_000
    )
