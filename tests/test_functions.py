"""Test column expressions against Python reference implementations, with synthetic bad input."""

import datetime
import json
import random
import re
from functools import cache
from urllib.parse import unquote_plus

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from relaylens.functions import casts, clock, numbers, urls
from relaylens.queries import nested, rows, scalars
from relaylens.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import at

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def evaluate(spark, expression, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def read_arguments(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return False, None, None, None, None
    filter_args = parsed["filter"] if isinstance(parsed.get("filter"), dict) else {}
    batch, zone, steps = (
        parsed.get("batch"),
        filter_args.get("zone"),
        filter_args.get("steps"),
    )
    batch = batch if type(batch) is int and LONG_MIN <= batch <= LONG_MAX else None
    n_steps = len(steps) if isinstance(steps, list) else None
    fields = {
        name: n for name, n in (("batch", batch), ("n_steps", n_steps)) if n is not None
    }
    summary = json.dumps(fields, separators=(",", ":"))
    return True, batch, zone if isinstance(zone, str) else None, n_steps, summary


JSON_TEXTS = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{}",
        " {}\n",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ],
    *[
        '{}],"items":[{}',
        "{'batch': 1}",
        '{"batch": NaN}',
        '{"batch": 01}',
        '{"batch": 1,}',
    ],
    *[
        '{"batch": 1e2}',
        '{"batch": 1.0}',
        '{"batch": -0}',
        '{"batch": "7"}',
        '{"Batch": 7}',
    ],
    *[f'{{"batch": {n}}}' for n in (LONG_MIN, LONG_MAX, LONG_MAX + 1)],
    *[
        '{"batch": 1, "batch": 2}',
        '{"batch": 1, "batch": null}',
        '{"b\\u0061tch": 3}',
        "\ufeff{}",
    ],
    '{"~batch": 1, "seal": "1", "corrupt": 2, "a": "\t"}',
    '{"~batch": 1, "seal": "1", "corrupt": 2}',
    '{"filter": {"zone": "a"}, "filter": 5}',
    '{"filter": "{\\"zone\\": \\"a\\"}"}',
    '{"filter": {"zone": "", "steps": "[1]"}}',
    '{"filter": {"zone": 4, "zone": "\\ud83d\\ude42\\"\\\\", "steps": [[1, 2], {"a": [3]}, null]}}',
    '{"filter": {"zone": "~z", "steps": [1e999]}, "batch": 5}',
    '{"batch": 12, "filter": {"zone": "a\\nb", "steps": [1, -2.5, true]}, "x": [{}]}',
]


def corrupt_text(text, rng):
    position = rng.randrange(len(text) + 1)
    insertion = rng.choice(["", *'{}[]",:\\ 0-e.x'])
    return text[:position] + insertion + text[position + rng.randrange(2) :]


def test_argument_parsing_matches_standard_json_parser(spark, data_folder):
    rng = random.Random(1)
    long_text = json.dumps({"filter": {"zone": 'ab"\\' * 50_000}})
    texts = [
        *JSON_TEXTS,
        long_text,
        *(corrupt_text(rng.choice(JSON_TEXTS[-2:]), rng) for _ in range(4_000)),
    ]
    data_dir = data_folder(
        sql_statements=[{"statement_id": n, "args": t} for n, t in enumerate(texts)]
    )
    actual = nested.statement_arguments(spark, data_dir).collect()
    assert {texts[row[0]]: row[1:] for row in actual} == {
        text: read_arguments(text) for text in texts
    }


def test_argument_parsing_matches_reference_on_generated_data(spark, medium_data):
    statements = read_table(spark, medium_data, "sql_statements").collect()
    expected = [(row.statement_id, *read_arguments(row.args)) for row in statements]
    assert_same_rows(nested.statement_arguments(spark, medium_data).collect(), expected)


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    return min(
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
    )


def reference_name_forms(name):
    if name is None:
        return [None] * 7
    name = name.strip(" ")
    slug = re.sub(" +", "-", name.lower())
    label = name[:16].rjust(16, ".")
    distance = edit_distance(slug, "norl-notebook")
    return [name, len(name), name.upper(), slug, name.split(" ")[0], label, distance]


def test_application_names_use_full_unicode_case_mapping(
    spark, medium_data, data_folder
):
    names = [
        None,
        "",
        "  ",
        "\tstraße  ǆ ",
        "ΟΔΟΣ Σ",
        "İi",
        "ﬃ" * 20,
        "🙂 e\u0301",
        "Norl  Notebook",
    ]
    edge_data = data_folder(
        spark_apps=[{"app_id": repr(name), "app_name": name} for name in names]
    )
    for data_dir in (medium_data, edge_data):
        apps = read_table(spark, data_dir, "spark_apps").collect()
        expected = [(app.app_id, *reference_name_forms(app.app_name)) for app in apps]
        assert_same_rows(
            scalars.application_name_forms(spark, data_dir).collect(), expected
        )


def test_invalid_utf8_escapes_decode_to_replacement_characters(spark):
    values = [
        "%C3%BC+x",
        "%FF",
        "a%C3",
        "%C3b",
        "%E2%82",
        "%F0%9F%99%82",
        "%C0%80",
        "%2B%25",
    ]
    input_urls = [f"wss://h/?accountId={value}" for value in values]
    decoded = evaluate(
        spark, lambda url: urls.get_query_parameter(url, "accountId"), input_urls
    )
    assert decoded == list(map(unquote_plus, values))


def test_to_amount_handles_extreme_exponents_and_many_digits(spark):
    cases = {
        "0e999999999": 0.0,
        "1e-999999999": 0.0,
        "1e999999999999": None,
        "0.004" + "9" * 60: 0.0,
        "0" * 60 + "1.005": 1.01,
        "-5e-3": -0.01,
        "0." + "0" * 50 + "1e52": 10.0,
    }
    assert evaluate(spark, casts.to_amount, cases) == list(cases.values())


def test_strict_cast_fails_only_when_invalid_column_is_selected(spark, data_folder):
    options = [{"conf_name": "n", "conf_value": value} for value in (" 12", None)]
    data_dir = data_folder(session_requests=[{"request_id": 1, "configs": options}])
    typed_df = rows.typed_option_values(spark, data_dir, strict=True)
    assert_same_rows(typed_df.select("as_long").collect(), [(12,), (None,)])
    with pytest.raises(SparkRuntimeException, match="Cannot convert to date"):
        typed_df.select("as_date").collect()


@pytest.mark.parametrize(
    ("expression", "in_python"),
    [
        (lambda n: numbers.quotient(n, 7), lambda n: n // 7),
        (lambda n: numbers.quotient_up(n, 7), lambda n: -(-n // 7)),
        (
            numbers.power_of_two_floor,
            lambda n: 1 << n.bit_length() - 1 if n > 0 else None,
        ),
    ],
    ids=["quotient", "quotient_up", "power_of_two_floor"],
)
def test_integer_arithmetic_is_exact_at_bigint_bounds(spark, expression, in_python):
    values = [LONG_MIN, -8, -7, -1, 0, 1, 7, 8, 2**62 - 1, LONG_MAX]
    assert evaluate(spark, expression, values, "BIGINT") == list(map(in_python, values))


def test_statement_rates_handle_zero_and_extreme_values(spark, data_folder):
    extremes = [{"duration_ms": n, "input_bytes": n} for n in (LONG_MIN, LONG_MAX, 0)]
    assert (
        len(
            scalars.statement_rates(
                spark, data_folder(sql_statements=extremes)
            ).collect()
        )
        == 3
    )


@pytest.mark.usefixtures("in_new_york")
def test_epoch_micros_round_trip_ignores_session_time_zone_dst(spark):
    times = [
        at(days=8, hours=2.5),
        datetime.datetime(2025, 11, 2, 1, 30),
        at(days=-30_000),
    ]
    epoch = datetime.datetime(1970, 1, 1)
    microsecond = datetime.timedelta(microseconds=1)
    micros = evaluate(spark, clock.epoch_micros, times, "TIMESTAMP_NTZ")
    assert micros == [(time - epoch) // microsecond for time in times]
    assert evaluate(spark, clock.from_epoch_micros, micros, "BIGINT") == times


def test_valid_json_arguments_are_parsed_regardless_of_depth_or_length(
    spark, data_folder
):
    deep_array = "[" * 50_000 + '{"a": "]"}' + "]" * 50_000
    valid = [f'"x": {deep_array}', f'"x": {"9" * 5_000}', f'"{"n" * 60_000}": 1']
    # These three members are intentionally malformed.
    malformed = [valid[0].replace('"a":', '"a"'), valid[0][:-1], f'"x": 0{"9" * 5_000}']
    rows = [
        {
            "statement_id": n,
            "args": f'{{"batch": 7, {member}, "filter": {{"steps": [1, [2]]}}}}',
        }
        for n, member in enumerate(valid + malformed)
    ]
    actual = sorted(
        nested.statement_arguments(spark, data_folder(sql_statements=rows)).collect()
    )
    assert [row.summary for row in actual] == ['{"batch":7,"n_steps":2}'] * 3 + [
        None
    ] * 3
