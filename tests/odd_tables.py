"""Small input tables covering edge cases: ties, duplicates, boundary values and invalid records.

All data is synthetic, and the malformed strings are intentional.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from itertools import count, product
from random import Random

from tests.builders import (
    ABSENT,
    AS_OF,
    NOON,
    make_bar,
    make_manifest,
    message,
    minutes,
    assign_offsets,
    make_observation,
    make_payload,
    prices,
    make_response,
)

RUN_DATES = (date(2026, 9, 21), date(2026, 9, 23), AS_OF)
WEEKDAYS = [
    day for n in range(90, -1, -1) if (day := AS_OF - timedelta(n)).weekday() < 5
]

# ACME, BOLT, CRÈME and DUSK form a chain in which only adjacent symbols are highly correlated.
CORRELATED_SYMBOLS = ("ACME", "BOLT", "CRÈME", "DUSK")
CONFIGURED_SYMBOLS = (*CORRELATED_SYMBOLS, "FLAT", "ZQBENCH")

SKIPPED_TIME = "2026-03-08 02:30:00"
REPEATED_TIME = "2025-11-02 01:30:00"
BAD_TIMES = (None, "", "NaT", "2026-9-1", "2026-02-30", SKIPPED_TIME, REPEATED_TIME)
BAD_NUMBERS = (None, math.nan, math.inf, 0.0, -1.0)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "daily_bars": _make_daily_bars(rng),
        "intraday_bars": _make_intraday_bars(rng),
        "price_messages": _make_messages(rng),
        "symbol_scope": [
            *(
                {"symbol": name, "sector": "Tools"}
                for name in (*CORRELATED_SYMBOLS, "FLAT", " acme\n")
            ),
            {"symbol": "bolt", "sector": "Zinc"},
            {"symbol": "DUSK", "sector": None},
            {"symbol": "ZQBENCH", "sector": None},
        ],
        "series_scope": [
            {"series_id": name} for name in ("zrate10y", "ZRATE10Y ", "JOBS", "NONE")
        ],
        "series_vintages": _make_vintages(rng),
        "series_catalog": [
            {
                "id": "JOBS",
                "title": 'a "b" \\u001F \x1f\x0b\t\x7f é 😀 </',
                "popularity": 3,
            },
            {"id": "none", "title": "not in normal form"},
        ],
        "series_documents": _make_documents(rng),
        "audit_manifests": _make_manifests(rng),
    }


def _make_daily_bars(rng: Random) -> list[dict]:
    shocks = [[rng.gauss(0, 0.004) for _ in range(16)] for _ in WEEKDAYS]
    closes = {"FLAT": [10.0] * len(WEEKDAYS)}
    for i, symbol in enumerate((*CORRELATED_SYMBOLS, "ZQBENCH")):
        growth = [1 + sum(daily_shocks[i : i + 8]) for daily_shocks in shocks]
        closes[symbol] = [
            round(50 * math.prod(growth[: n + 1]), 2) for n in range(len(growth))
        ]

    rows, fetch_ids = [], count(1)
    for as_of, symbol in product(RUN_DATES, CONFIGURED_SYMBOLS):
        if (as_of, symbol) == (RUN_DATES[1], "DUSK"):
            continue
        for _ in range(5 if symbol == "ZQBENCH" else rng.randint(1, 2)):
            bars = [
                make_bar(str(as_of - timedelta(n)), **prices(closes[symbol][0]))
                for n in (366, 365)
            ]
            for row in bars:
                row["adj_close"] = None
            for day, close in zip(WEEKDAYS, closes[symbol]):
                is_halted = (
                    symbol == "BOLT" and day.month == 8 and day.day in range(10, 14)
                )
                if day <= as_of and not is_halted:
                    factor = 0.5 if day.month < 8 else 0.99 if day.month < 9 else 1
                    adj_close = {"ZQBENCH": close * factor, "FLAT": None}.get(
                        symbol, close
                    )
                    time_template = rng.choice(
                        ["{}", "{} 00:00:00", "{}T04:00:00Z", "{} 00:00:00-04:00"]
                    )
                    bars.append(
                        make_bar(time_template.format(day), **prices(close))
                        | {"adj_close": math.nan if rng.random() < 0.05 else adj_close}
                        | {
                            "volume": rng.choice(
                                [100.0] * 6 + [100.9, 250.0, -0.5, 2.0**62]
                            )
                        }
                    )
            raw_symbol = rng.choice([symbol, symbol.lower(), f" {symbol}\t"])
            rows += make_response(raw_symbol, next(fetch_ids), [*bars, bars[-1]], as_of)

    rows += make_response("ZQBENCH", next(fetch_ids), reversed([*bars, bars[-1]]))
    rows += make_response("STRAY", next(fetch_ids), _make_invalid_bars())
    rows += make_response(
        "ONE",
        next(fetch_ids),
        [make_bar("2026-09-22"), make_bar("2026-09-22 09:30:00.25")],
    )
    for name in (" ", "X" * 20, "X" * 20 + " "):
        rows += make_response(name, next(fetch_ids), [make_bar()])
    return rows


def _make_invalid_bars() -> list[dict]:
    columns = ("open", "high", "low", "close", "adj_close", "volume")
    return [
        *(make_bar(time) for time in BAD_TIMES),
        *(
            make_bar(**{column: value})
            for column, value in product(columns, BAD_NUMBERS)
        ),
        make_bar(volume=2.0**63),
        make_bar(high=9.0, adj_close=-math.inf),
    ]


def _make_intraday_bars(rng: Random) -> list[dict]:
    rows = make_response("ACME", 0, _make_invalid_bars())
    fetch_ids = count(1)
    for _, symbol in product(range(2), (*CONFIGURED_SYMBOLS, "STRAY")):
        event_times = [
            NOON + minutes(5 * n) for n in sorted(rng.sample(range(-40, 55), 30))
        ]
        bars = [
            make_bar(t.isoformat(), volume=rng.choice([0.0, 100.0, 700.0]))
            for t in event_times
        ]
        partial_bar = bars[-1] | prices(11.0) | {"adj_close": None}
        rows += make_response(symbol.title(), next(fetch_ids), [*bars, partial_bar])
    return rows + make_response("FLAT", next(fetch_ids), [make_bar(NOON.isoformat())])


def _make_messages(rng: Random) -> list[dict]:
    edge_cases = [
        {"close": None},
        {"event_id": ABSENT},
        {"close": "10"},
        {"volume": 1.0},
        {"volume": -1},
        {"open": 0},
        {"high": 1},
        {"interval": " 5M"},
        {"interval": "1d"},
        {"source": "YFinance"},
        {"source": "YFinance", "low": -1},
        {"ingested_at": "soon"},
        {"ingested_at": "2026-09-22"},
        {"adjusted_close": -1},
        {"adjusted_close": ABSENT},
        {"volume": 2**62},
        {"event_id": "shared"},
        {"event_id": ""},
        {"venue": {"lit": True}, 'a" b': [1], "Close": False},
    ]
    midnight = datetime(2026, 9, 24, tzinfo=UTC)
    event_times = [
        start + minutes(5 * n) for start in (NOON, midnight) for n in range(-12, 12)
    ]
    event_times += [
        NOON + minutes(n) for n in (-155, -150, 235, 240, 0.5 / 60, 5 + 0.5 / 60)
    ]

    rows = []
    for symbol, event_time in product(
        ("ACME", "acme", "ZQBENCH", "STRAY"), event_times
    ):
        for i in range(rng.randint(0, 6 if symbol == "ZQBENCH" else 2)):
            close = rng.choice([10.0, 10.0, 10.01, 10.02, 9.99, 9.97, 10.2, 14.0])
            overrides = rng.choice(
                [{}] * 12 + edge_cases + [{"event_id": f"{event_time} {i}"}] * 3
            )
            key = rng.choice([symbol] * 9 + [None, f"{symbol} ", "OTHER"])
            sent_at = event_time + minutes(rng.choice([5, 5, 10, 35, 40, 36 * 60]))
            value = make_payload(event_time, symbol, **{"close": close} | overrides)
            rows.append(message(value, key, sent_at, kafka_partition=rng.randrange(2)))

    malformed_payloads = (
        None,
        "",
        " \n",
        "{}",
        "null",
        "17",
        f"[{make_payload()}]",
        make_payload()[:-1],
        "é\r\n" * 3000,
    )
    rows += [message(payload) for payload in malformed_payloads]
    rows.append(message('{"a": 1, "a": "x", "b": {"c": 1, "c": 2}}'))
    rows.append(message(make_payload(datetime(1969, 12, 31, 23, 59, 59, 5, UTC))))
    rows.append(message(make_payload(NOON + timedelta(20)), sent=NOON + timedelta(3)))
    for offset in (
        0,
        2**14 - 1,
        2**14,
        2**14 + 2,
        2**15 + 1,
        2**34 - 1,
        2**34 + 1,
        2**62,
    ):
        rows.append(message(make_payload(), kafka_topic="other", kafka_offset=offset))
    rng.shuffle(rows)
    return assign_offsets(rows)


def _make_vintages(rng: Random) -> list[dict]:
    def make_vintage(
        series_id: str, day: date, value: str, lag_days: int, duration_days: int | None
    ) -> dict:
        start_date = day + timedelta(lag_days)
        end_date = (
            date.max if duration_days is None else start_date + timedelta(duration_days)
        )
        realtime_period = {
            "realtime_start": str(start_date),
            "realtime_end": str(end_date),
        }
        return make_observation(str(day), value, series_id=series_id, **realtime_period)

    rows = []
    for day in WEEKDAYS:
        value = "." if day.day == 7 else f"{rng.uniform(3, 5):.2f}"
        rows.append(
            make_vintage(rng.choice(["ZRATE10Y", " zrate10y"]), day, value, 1, None)
        )
    for series_id, year, month in product(
        ("ZPRICEIDX", "JOBS"), (2025, 2026), range(1, 13)
    ):
        for _ in range(rng.randint(0, 4)):
            value = rng.choice(["0", "-0", ".", "-1.5", " 1.2e2 ", "+.5", "7."])
            period = rng.choice([-60, 10, 20, 21]), rng.choice([0, 9, 10, 40, None])
            rows += [
                make_vintage(series_id, date(year, month, 1), value, *period)
            ] * rng.randint(1, 2)

    malformed_values = (None, "", " .", "NaN", "1e999", "1.5d", "1,2", "٣")
    rows += [make_observation(value=text) for text in malformed_values]
    rows += [
        make_observation(day)
        for day in (None, "2026-9", "2026-02-29", "0000-01-01", "0001-01-01")
    ]
    rows += [
        make_observation(realtime_end=day)
        for day in (None, "open", "2026-09-01", "2026-09-02")
    ]
    return rows + [
        make_observation(series_id=name) for name in ("\n", "S" * 50, "S" * 51)
    ]


def _make_documents(rng: Random) -> list[dict]:
    def make_entry() -> dict:
        days = rng.choices(["2026-06-01", "2025-07-01", "2026-08-01", "2026-8"], k=4)
        observations = [
            make_observation(d, rng.choice(["1", "1.0", "2", ".", "n/a", None]))
            for d in days
        ]
        return {
            "metadata": {"title": f"Title {rng.random():.2f}"},
            "observations": observations,
        }

    malformed_entries = {
        "NULL": None,
        "BARE": {},
        "ODD": {"metadata": 3, "observations": [None, 5, {}]},
    }
    keys = ("JOBS", " jobs", "RENT")
    bodies = [
        json.dumps({key: make_entry() for key in keys}, indent=n) for n in range(9)
    ]
    bodies += [
        json.dumps(
            malformed_entries | {"NO_LIST": {"observations": {"date": "2026-06-01"}}}
        ),
        f'{{"TWICE": {json.dumps(make_entry())}, "TWICE": {json.dumps(make_entry())}}}',
        json.dumps({"JOBS": make_entry(), "error_code": 429}),
        *(bodies[0][:-1], bodies[0] + " x", f"[{bodies[0]}]", "", "{}", "null"),
    ]
    return [
        {"document_id": 100 - i, "as_of": RUN_DATES[i % 3], "body": body}
        for i, body in enumerate(bodies)
    ]


def _make_manifests(rng: Random) -> list[dict]:
    edge_cases = [
        {"as_of": "2026-9-1"},
        {"run_id": ABSENT},
        {"counts": [1, 2]},
        *(
            {"counts": {"market_prices": n, "economic_observations": 1}}
            for n in (12.0, "1", 2**63)
        ),
        *(
            {"counts": {"market_prices": -1, "economic_observations": n}}
            for n in (True, None, 0)
        ),
        *(
            {"objects": objects}
            for objects in (ABSENT, ["market_raw"], {"fred_raw": None, "x": 1})
        ),
    ]
    rows = []
    for bucket, age_days in product(("lake", "Lake", "new"), range(40)):
        day = AS_OF - timedelta(age_days)
        for _ in range(
            0
            if bucket == "new" and age_days != 6
            else rng.randint(0, 2) + (age_days == 6)
        ):
            body = make_manifest(day, **rng.choice([{}] * 6 + edge_cases))
            body = rng.choice([body] * 12 + [body[:-1], body + "}", f"[{body}]", ""])
            version_metadata = {
                "version_id": -len(rows),
                "written_at": NOON + minutes(rng.randrange(2)),
            }
            rows.append(
                {"bucket_name": bucket, "as_of": day, "body": body, **version_metadata}
            )
    return rows
