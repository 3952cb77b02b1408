"""Tests comparing response body decoding with Python's JSON parser. Malformed bodies are synthetic."""

import json
import math
import random
import re

from pyspark.sql.functions import col

from ratelab.functions.bodies import decode_body, outline_body
from tests.building import make_df

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")

VALUES = [
    *(
        "1",
        "-0",
        "0.0",
        "-2.5",
        "5.7e-7",
        "1E+3",
        "1e999",
        "-1e999",
        "1e-999",
        "9" * 45,
    ),
    *(
        "0.1234567890123456789012",
        '"2.5"',
        '"-1e3"',
        '"1e999"',
        '"+1"',
        '"01"',
        '"1."',
        '".5"',
    ),
    *(
        '" 1"',
        '"1\\n"',
        '"1d"',
        '"0x10"',
        '"NaN"',
        '"Infinity"',
        '"12,5"',
        '"١٢"',
        '""',
    ),
    *("null", "true", "{}", '{"A":1,"A":2}', "[1]"),
]
TIMES = [
    *(
        "1704067200",
        "0",
        "-1",
        "1.0",
        "1e3",
        "9" * 25,
        "null",
        "true",
        "[1]",
        '{"a":1,"a":2}',
    ),
    *('"1704067200"', '" 1"', '"+1"', '"\\u0031"', '"\\t1"', '""'),
]
NOT_OBJECTS = ["[]", "null", "3", '""', '"{\\"A\\":1}"', '"\\u007b}"', '[{"A":1}]']
VALID_BODY = '{"timestamp":1,"rates":{"A":1}}'
MALFORMED_BODIES = [
    *(
        None,
        "",
        " \n",
        "null",
        "[]",
        "5",
        '"text"',
        "<html>",
        f"[{VALID_BODY}]",
        f"\ufeff{VALID_BODY}",
    ),
    *(
        f"{VALID_BODY} x",
        f"{VALID_BODY}{VALID_BODY}",
        f"{VALID_BODY},{VALID_BODY}",
        f"{VALID_BODY}}}",
        f"{VALID_BODY}]}}",
        f"{VALID_BODY},",
    ),
    *(
        VALID_BODY.replace('"', "'"),
        VALID_BODY[:-1] + ",}",
        VALID_BODY.replace(":1}", ":NaN}"),
    ),
    *(
        VALID_BODY.replace(":1}", ":01}"),
        VALID_BODY[:-1] + ',"note":"a\tb"}',
        "// note\n" + VALID_BODY,
    ),
    *(
        VALID_BODY + '],"x":[{}',
        VALID_BODY + '],"closed":true} {}',
        VALID_BODY + ',{}],"x":[{}',
    ),
    *(
        VALID_BODY + '],"items":[{"timestamp":5,"rates":{"A":9}}',
        VALID_BODY + '],"items":[{},' + VALID_BODY,
    ),
    *(VALID_BODY[:end] for end in range(1, len(VALID_BODY))),
]


def generate_long_key_bodies():
    for key in ("k" * 50_001, '\\"🙂' * 30_000):
        yield VALID_BODY[:-1] + f',"{key}":{{"{key}" \n:[1]}}}}'
        yield f'{{"note":"{key}","rates":{{"{key}":1,"":2,"{key}B":"3","{key}":4}},"timestamp":5}}'
        yield f'{{"rates":{{"{key}":"n/a","A":"{key}"}},"timestamp":"5"}}'
        yield f'{{"rates":["{key}":1]}}'
        yield f'{{"rates":{{"{key}"\x0b:1}}}}'
        yield f'{{"rates":{{"{key}:1}}}}'


def generate_bodies():
    rng = random.Random(1)

    def random_rates():
        keys = rng.choices(["A", "B", "a", "", "\\u0041", "円"], k=rng.randrange(5))
        values = rng.choice([VALUES, VALUES[:6]])
        return "{" + ",".join(f'"{key}": {rng.choice(values)}' for key in keys) + "}"

    def random_field():
        return rng.choice(
            [f'"rates":{random_rates()}'] * 4
            + [f'"timestamp":{rng.choice(TIMES)}', '"timestamp":1704067200'] * 2
            + [f'"rates":{rng.choice(NOT_OBJECTS)}', '"RATES":{"Z":1}', '"closed":"]}"']
        )

    bodies = [
        " {" + ",\n".join(random_field() for _ in range(n % 5)) + "} "
        for n in range(1500)
    ]
    bodies += [
        VALID_BODY[:-1] + f',"note":{large_value}}}'
        for large_value in ("9" * 1200, "[" * 1100 + "]" * 1100)
    ]
    bodies += list(generate_long_key_bodies())
    return (
        MALFORMED_BODIES
        + bodies
        + [f'{{"rates":{{"A":{value},"B":2}}}}' for value in VALUES]
    )


def reference_parse_body(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return {"well_formed": False, "epoch": None, "rates": None}
    timestamp = parsed.get("timestamp")
    rates = parsed.get("rates")
    return {
        "well_formed": True,
        "epoch": (
            timestamp if type(timestamp) is int and abs(timestamp) < 2**63 else None
        ),
        "rates": (
            {k: parse_rate(v) for k, v in rates.items()}
            if isinstance(rates, dict)
            else None
        ),
    }


def parse_rate(value):
    if type(value) in (int, float) or (
        isinstance(value, str) and NUMBER.fullmatch(value)
    ):
        return float(value) if math.isfinite(float(value)) else None
    return None


def test_body_decoding_matches_python_json_parser(spark):
    body = col("body")
    decoded_df = make_df(
        spark, [(text,) for text in generate_bodies()], "body string"
    ).select(
        body,
        decode_body(body, "rates").alias("full"),
        outline_body(body, "rates").alias("outline"),
    )
    for row in decoded_df.toArrow().to_pylist():
        expected = reference_parse_body(row["body"])
        entries = row["full"]["rates"]
        assert (
            row["full"] | {"rates": None if entries is None else dict(entries)}
            == expected
        ), row
        assert entries is None or len(entries) == len(expected["rates"]), row
        has_rates = expected["rates"] is not None
        assert row["outline"] == {
            "epoch": expected["epoch"],
            "has_rates": has_rates,
        }, row
