"""Six small tables of deliberately dirty data. All rows, including malformed ones, are synthetic."""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from ratelab.sources import tables
from tests.building import make_arrow_table, at, day, make_envelope

LEVELS = {
    "IDR": 15_000.0,
    "EUR": 0.9,
    "JPY": 150.0,
    "GBP": 0.8,
    "CHF": 0.87,
    "QQQQQ": 0.0004,
}
MALFORMED_CODES = [
    None,
    "",
    "idr",
    "IDR ",
    "ＩＤＲ",
    "€",
    "\U0001f4b6",
    "EUR\n",
    "X" * 300,
]
BAD_RATES = [None, math.nan, math.inf, -math.inf, 0.0, -1.5]
BAD_VALUES = [
    "null",
    '"n/a"',
    '"NaN"',
    '"12,5"',
    '" 1"',
    '"1d"',
    "{}",
    "[1]",
    "true",
    "0",
    "-2",
]
BAD_TIMES = ["null", "-1", "1706745600000", '"1706745600"', "1706745600.0"]
BAD_BODIES = [
    None,
    "",
    "  ",
    "[]",
    "null",
    "<html>down</html>",
    '{"error":true}',
    '{"rates":{"I',
]
NOTE = r'"note":"a \"quote\" {}"'
FETCH_LAGS = [-2.5, 0, 30.125, 3600.9, 3601, 200_000]

# The data starts on 2024-02-18 and spans a month end and the queries' cutoff and run dates.
FIRST_DAY, N_DAYS = 48, 42


def write(output_dir: Path, empty: bool = False) -> str:
    rng = random.Random(7)
    observations = _generate_observations(rng)
    rows_by_table = {
        "observations": observations,
        "quote_records": _generate_quote_records(rng, observations),
        "rate_payloads": _generate_payloads(rng, "a", "rates"),
        "conversion_payloads": _generate_payloads(rng, "b", "conversion_rates"),
        "watchlists": [
            (1, ["EUR", "GBP", "JPY", "IDR", "SGD"]),
            (2, None),
            (3, []),
            (4, [None, "EUR", "EUR", "eur", "", "PEG", "NOWHERE"]),
        ],
        "rate_requests": _generate_requests(rng, observations),
    }
    for name, rows in rows_by_table.items():
        rows = [] if empty else rows + rng.choices(rows, k=12 * (name != "watchlists"))
        rng.shuffle(rows)
        table = make_arrow_table(rows, tables.SCHEMAS[name])
        pq.write_table(table, tables.path(str(output_dir), name))
    return str(output_dir)


def _random_timestamp(rng):
    return at(FIRST_DAY + rng.randrange(N_DAYS), hours=rng.choice([0, 1, 3, 17, 23.5]))


def _random_rate(rng, code):
    return LEVELS.get(code, 2.0) * math.exp(rng.gauss(0, 0.02))


def _generate_observations(rng):
    quotes = [
        (code, _random_rate(rng, code), _random_timestamp(rng))
        for code in LEVELS
        for _ in range(150)
    ]
    quotes += [("PEG", 3.75, _random_timestamp(rng)) for _ in range(120)]
    quotes += [("LINE", 2.0 + n / 4, at(FIRST_DAY + n)) for n in range(N_DAYS)]
    quotes += [
        ("ONEDAY", rate, at(FIRST_DAY + 3, hours=rate)) for rate in (1.0, 2.0, 6.0)
    ]
    quotes += [
        (code, 1.25, _random_timestamp(rng))
        for code in MALFORMED_CODES
        for _ in range(2)
    ]
    quotes += [
        (code, rate, _random_timestamp(rng))
        for code in LEVELS
        for rate in BAD_RATES * 3
    ]
    quotes += [(code, 100 * LEVELS[code], _random_timestamp(rng)) for code in LEVELS]
    quotes += [
        ("IDR", 15_000.0, None),
        ("UNTIMED", 1.0, None),
        ("DEAD", math.nan, at(FIRST_DAY)),
    ]
    quotes += [("EUR", 0.91, at(FIRST_DAY + 5, seconds=0.25))]
    seq_numbers = rng.sample(range(0, 10**6, 10), len(quotes))
    rows = []
    for (code, rate, event_time), seq in zip(quotes, seq_numbers):
        date = event_time.date() if event_time else day(FIRST_DAY)
        if code in LEVELS and rng.random() < 0.05:
            date = rng.choice([None, day(FIRST_DAY + rng.randrange(N_DAYS))])
        rows.append((code, rate, event_time, date, seq))
    # Add a superseded row that is alone in its date partition, so compaction empties the partition.
    return rows + [("LINE", 2.0, at(FIRST_DAY), day(FIRST_DAY - 1), -5)]


def _generate_quote_records(rng, observations):
    rows = []
    whole_second_rows = [
        row for row in observations if row[2] is not None and row[2].microsecond == 0
    ]
    for code, rate, event_time, _, seq in rng.sample(whole_second_rows, 120):
        seq_offset, rate_changed = rng.choice(
            [(0, False), (0, True), (1, False), (2, True), (-1, True)]
        )
        rate = _random_rate(rng, code) if rate_changed else rate
        rows.append((seq + seq_offset, code, rate, int(event_time.timestamp())))
    for i, code in enumerate([*LEVELS, "SGD", *MALFORMED_CODES] * 5):
        event_time = int(_random_timestamp(rng).timestamp()) + rng.choice(
            [0, 60, 5 * 86_400]
        )
        rate = rng.choice([_random_rate(rng, code)] * 6 + BAD_RATES)
        event_time = rng.choice([event_time] * 9 + [None, -1, event_time * 1000])
        rows.append((10**6 + i, code, rate, event_time))
    return rows


def _generate_payloads(rng, provider, rates_key):
    rows = []
    for seq in range(160):
        event_time = _random_timestamp(rng)
        base = rng.choice(["USD"] * 10 + ["EUR", "CHF", "usd", None])
        codes = rng.sample(["USD", "SGD", "idr", "", *LEVELS], rng.randrange(9))
        entries = [
            f'"{code}":'
            + rng.choice([repr(rate)] * 30 + [f'"{rate}"'] * 4 + BAD_VALUES)
            for code in codes + codes[: rng.random() < 0.2]
            for rate in [_random_rate(rng, code)]
        ]
        timestamp_json = rng.choice([str(int(event_time.timestamp()))] * 40 + BAD_TIMES)
        body = f'{{"timestamp":{timestamp_json},\n{NOTE},"{rates_key}":{{{",".join(entries)}}}}}'
        body = rng.choice(
            [body] * 40 + BAD_BODIES + [body + " x", f'{{"{rates_key}":[]}}']
        )
        fetched_at = event_time + datetime.timedelta(seconds=rng.choice(FETCH_LAGS))
        status = rng.choice([200] * 8 + [None, 503])
        rows.append(make_envelope(seq * 3, body, fetched_at, base, provider, status))

    # A multi-hop chain from USD with a cycle and two paths to FAR, plus a disconnected pair.
    adjacency = {
        "CHF": ["HOPA", "HOPB"],
        "HOPA": ["FAR", "CHF"],
        "HOPB": ["FAR"],
        "FAR": ["END"],
    }
    for i, (base, codes) in enumerate({**adjacency, "LOST": ["ALONE"]}.items()):
        rates = {code: 2.0 + i for code in codes}
        body = json.dumps(
            {"timestamp": int(at(FIRST_DAY).timestamp()), rates_key: rates}
        )
        rows.append(make_envelope(1000 + i, body, at(FIRST_DAY), base, provider))
    unrecovered_failure = make_envelope(
        2000, "<html>", at(FIRST_DAY + N_DAYS + 9), provider=provider
    )
    return [*rows, unrecovered_failure]


def _generate_requests(rng, observations):
    rows = []
    for request_id in range(150):
        code, _, event_time, _, _ = rng.choice(observations)
        requested_at = rng.choice(
            [event_time, _random_timestamp(rng), at(FIRST_DAY - 9), at(200), None]
        )
        target_date = rng.choice([day(rng.randrange(200))] * 5 + [None])
        code = rng.choice([code] * 9 + ["NOWHERE", None])
        rows.append(
            (
                request_id,
                code,
                rng.choice([10.0, -2.5, 0.0, None]),
                requested_at,
                target_date,
            )
        )
    return rows
