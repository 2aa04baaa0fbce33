"""Synthetic market data covering every kind of data quality issue. The malformed text is synthetic too."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random
from zoneinfo import ZoneInfo

from tests.tables import (
    parse_utc,
    price,
    make_reading,
    record,
    make_response,
    make_sheet_row,
    make_unit,
)

# Covers both DST transitions with their adjacent days, and two dates a week apart.
PERIOD_COUNT_BY_DATE = {
    "2026-03-28": 48,
    "2026-03-29": 46,
    "2026-03-30": 48,
    "2026-10-18": 48,
    "2026-10-24": 48,
    "2026-10-25": 50,
    "2026-10-26": 48,
    "2026-10-28": 48,
    "2026-11-01": 48,
}
OUT_OF_RANGE_PERIODS = (-(2**31), -3, 0, 47, 49, 51, 63, 64, 200, 2**31 - 1)
MISSING_PERIOD = 13

SPECIAL_CHARS_NAME = 'Øst, "North" & Co.\r\n(in administration) '
EARLY = parse_utc("2026-03-29T23:30")
MIDDLE = parse_utc("2026-10-25T00:30")
LATE = parse_utc("2026-11-08T04:00")

REGISTER = [
    make_unit(
        "NUKE-1",
        "Alder Atomic Ltd",
        "100.000",
        "NUCLEAR",
        pulled=EARLY,
        nationalGridBmUnit="N1",
    ),
    make_unit(
        "NUKE-1",
        "Alder Atomic Ltd",
        "100",
        "NUCLEAR",
        pulled=LATE,
        nationalGridBmUnit="N1",
    ),
    make_unit("GAS-1", "Birch Power plc", pulled=EARLY),
    make_unit("GAS-1", "Alder Atomic Ltd", pulled=MIDDLE),
    make_unit("GAS-1", "Birch Power plc", pulled=LATE),
    make_unit("GAS-2", "Birch Power plc", "90", party="BIRCH-2", pulled=MIDDLE),
    make_unit("GAS-2", "Birch Power plc", "120", party="BIRCH-2", pulled=MIDDLE),
    make_unit("GAS-3", "BIRCH POWER PLC", "n/a", party="BIRCH-2", pulled=LATE),
    make_unit("WIND-1", SPECIAL_CHARS_NAME, "80", "WIND", pulled=EARLY),
    make_unit("WIND-1", SPECIAL_CHARS_NAME, "80", "WIND", pulled=EARLY),
    make_unit("WIND-2", "", None, "WIND", pulled=EARLY),
    make_unit("FLEX-1", "Cedar Flex Ltd", "2", None, pulled=EARLY),
    make_unit("FLEX-2", "Cedar Flex Ltd", "-5", "UNCLASSIFIED", pulled=LATE),
    make_unit(
        "LINK-1",
        "Dune MARKET Coupling",
        "0",
        None,
        pulled=EARLY,
        interconnectorId="LINK-A",
    ),
    make_unit("LINK-2", "Elm Cable Ltd", "500", "INTFR", pulled=EARLY),
    make_unit("LOST-1", None, "60", None, party=None, pulled=EARLY),
    make_unit("LOST-2", None, "60", "intertidal", party="LOST", pulled=EARLY),
    make_unit("WIND-3", "Gorse Wind Ltd", "70", "WIND", pulled=EARLY),
    make_unit("MUTE-1", "Fir Hydro Ltd", pulled=EARLY),
    make_unit(None, "Fir Holdings Ltd", party="Fir Hydro Ltd-ID", pulled=EARLY),
]
METERED_UNITS = sorted({row["elexonBmUnit"] for row in REGISTER} - {None, "MUTE-1"}) + [
    "SHOP",
    "gas-1",
]

MALFORMED_BODIES = (
    None,
    "",
    "<html>",
    '{"data": [{"a"',
    "[] []",
    "{}",
    '{"Data": []}',
    "7",
    "[1]",
)
NUMBER_CELLS = (
    "",
    " ",
    "7",
    " 7 ",
    "7.0",
    "-3",
    "2.5",
    "1.2e1",
    "1,204.5",
    "nan",
    "inf",
    "#REF!",
)


def generate_edge_case_market() -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(11)
    return {
        "readings": _generate_readings(rng),
        "units": [dict(row) for row in REGISTER],
        "prices": _generate_prices(rng),
        "reading_responses": _generate_reading_responses(rng),
        "price_responses": _generate_price_responses(rng),
        "unit_responses": _generate_unit_responses(),
        "sheet_operator_daily": _generate_sheet_rows(rng, "sheet_operator_daily"),
        "sheet_fuel_mix": _generate_sheet_rows(rng, "sheet_fuel_mix"),
    }


def _quantity(rng: Random) -> float | None:
    typical_mwh = round(rng.uniform(-5, 45), 3)
    return rng.choices([typical_mwh, 0.0, None, 900.5], [90, 6, 3, 1])[0]


def _generate_end_time(rng: Random, day: str, period: int) -> str | None:
    midnight = datetime.fromisoformat(day).replace(tzinfo=ZoneInfo("Europe/London"))
    end = midnight.astimezone(ZoneInfo("UTC")) + timedelta(minutes=30 * (period % 100))
    correct, hour_ahead = (
        f"{end + timedelta(hours=n):%Y-%m-%dT%H:%M:%S}" for n in (0, 1)
    )
    invalid = [
        None,
        "soon",
        correct.replace("T", " "),
        "2026-02-30T00:00:00",
        "2026-01-01T00:00:00",
    ]
    return rng.choice([correct, correct + "Z", hour_ahead, *invalid])


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for day, period_count in PERIOD_COUNT_BY_DATE.items():
        periods = sorted(
            {*range(1, period_count + 1), *OUT_OF_RANGE_PERIODS} - {MISSING_PERIOD}
        )
        values = {
            (id_, period): _quantity(rng) for id_ in METERED_UNITS for period in periods
        }
        for lag in rng.sample([1, 3, 4, 9, 15], rng.randint(1, 4)):
            pulled = parse_utc(f"{day}T23:45") + timedelta(days=lag)
            for (unit_id, period), value in values.items():
                for _ in range(rng.choices([0, 1, 3], [8, 88, 4])[0]):
                    extra_fields = {
                        "nationalGridBmUnitId": rng.choice([None, "N1", "N2"]),
                        "psrType": rng.choice([None, "Generation", "Load"]),
                        "halfHourEndTime": _generate_end_time(rng, day, period),
                    }
                    quantity = value if rng.random() < 0.9 else _quantity(rng)
                    rows.append(
                        make_reading(
                            unit_id, quantity, day, period, pulled, **extra_fields
                        )
                    )
    rng.shuffle(rows)
    return rows


def _generate_prices(rng: Random) -> list[dict]:
    rows = []
    for day in [*list(PERIOD_COUNT_BY_DATE)[:-1], "2026-10-27"]:
        for period in range(51):
            rows.append(price(0.0, day, period, provider="N2EXMIDP"))
            for pulled in rng.choices(
                [MIDDLE, LATE], k=rng.choices([0, 1, 3], [1, 8, 1])[0]
            ):
                is_night = period < 4 or period > 44
                typical_price = round(
                    rng.uniform(-60, 5) if is_night else rng.uniform(-9, 140), 2
                )
                value = rng.choices(
                    [typical_price, None, 0.0, -200.0, 7000.0], [90, 4, 2, 2, 2]
                )[0]
                rows.append(price(value, day, period, pulled))
    return rows


def _generate_reading_responses(rng: Random) -> list[dict]:
    yesterday = parse_utc("2026-11-09T23:59")
    today = parse_utc("2026-11-10T00:01")

    def make_pull(day: str, pulled: datetime) -> list[dict]:
        def make_records(period: int) -> list[dict]:
            valid = [record(id_, _quantity(rng), day, period) for id_ in METERED_UNITS]
            quoted = record(
                "GAS-1", "12.5", day, str(period), meter={"site": {"kv": 33}, "x": {}}
            )
            malformed = [
                record("GAS-2", "lots", day, period, tags=[1]),
                record("GAS-3", 4, day, 1.5),
            ]
            return [
                *valid,
                quoted,
                quoted,
                *malformed,
                {"bmUnit": "NUKE-1", "quantity": 3},
                {},
            ]

        array_response = make_response(
            " \n" + json.dumps(make_records(50)), day, 50, pulled
        )
        return [
            array_response,
            *[
                make_response(make_records(period), day, period, pulled)
                for period in (1, 2)
            ],
        ]

    return [
        *make_pull("2026-10-16", yesterday),
        *make_pull("2026-10-17", today),
        *make_pull("2026-10-24", yesterday),
        *make_pull("2026-10-24", today),
        *make_pull("2026-10-25", yesterday),
        *make_pull("2026-10-25", today),
        *[
            make_response("[]", "2026-10-25", 2, today, status)
            for status in (None, 204, 404, 429, 503)
        ],
        *make_pull("2026-10-26", yesterday),
        make_response([], "2026-10-26", 1, today),
        *[make_response(body, "2026-10-28", 7, today) for body in MALFORMED_BODIES],
        *make_pull("2026-11-03", today),
    ]


def _generate_price_responses(rng: Random) -> list[dict]:
    def make_records(day: str, *periods) -> list[dict]:
        values = [round(rng.uniform(-20, 90), 2), "55.5", None, "dear"]
        return [
            price(rng.choices(values, [7, 1, 1, 1])[0], day, period)
            for period in periods
        ]

    bst_records = make_records("2026-10-24", *range(3, 49), 7, "8", 8.5) + make_records(
        "2026-10-25", 1, 2
    )
    return [
        make_response(bst_records, "2026-10-24", pulled=parse_utc("2026-11-09T06:00")),
        make_response(
            make_records("2026-10-25", 1, 2),
            "2026-10-24",
            pulled=parse_utc("2026-11-10T06:00"),
        ),
        make_response(
            make_records("2026-10-25", 2, 3, 50),
            "2026-10-25",
            pulled=parse_utc("2026-11-09T06:00"),
        ),
        make_response("[{", "2026-10-25", pulled=parse_utc("2026-11-10T06:00")),
        make_response(
            make_records("2026-13-01", 1) + [{}],
            "2026-10-26",
            pulled=parse_utc("2026-11-10T06:00"),
        ),
        make_response(
            make_records("2026-03-30", 5),
            "2026-03-30",
            pulled=parse_utc("2026-11-10T06:00"),
        ),
    ]


def _generate_unit_responses() -> list[dict]:
    extra_fields = {
        "site": {"zone": "Z1", "link": {"kv": 400, "shared": False}},
        "flags": ["metered"],
    }
    return [
        make_response(REGISTER[:3], pulled=EARLY),
        make_response(REGISTER[:9], pulled=MIDDLE),
        make_response([row | extra_fields for row in REGISTER[9:]], pulled=MIDDLE),
        make_response(REGISTER[:5], pulled=LATE),
        make_response('[{"elexonBmUnit": "CUT', pulled=LATE),
        make_response([], pulled=parse_utc("2026-11-10T04:00")),
    ]


def _generate_sheet_rows(rng: Random, table: str) -> list[dict]:
    text_cells = {
        "settlement_date": ("2026-09-05", "2026-10-24", "2026-10-25", "24/10/2026", ""),
        "lead_party_name": (
            "Alder Atomic Ltd",
            "Birch Power plc",
            "Gone Ltd",
            SPECIAL_CHARS_NAME,
            " ",
            "",
        ),
        "lead_party_id": ("OLD", ""),
        "fuel_type": ("CCGT", "NUCLEAR", ""),
    }
    columns = make_sheet_row(table).keys()
    return [
        make_sheet_row(
            table,
            **{
                name: rng.choice(text_cells.get(name, NUMBER_CELLS)) for name in columns
            },
        )
        for _ in range(150)
    ]
