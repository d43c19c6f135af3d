"""Small input tables that satisfy only the guaranteed constraints and otherwise cover as many edge cases as possible.

All people, places and records are synthetic test data, including the malformed lines and the SQL injection id.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import write_table
from venuelens.functions.week import GRID_COLUMNS, GRID_KEYS

START_TIME = datetime(2024, 6, 1)
STATE_SIZES = {
    "ON": 101,
    "BW": 101,
    "HI": 101,
    "OH": 101,
    "AZ": 100,
    "on": 3,
    "ON ": 2,
    "": 2,
    None: 25,
}
STATE_HOUR_OFFSETS = {"ON": 3, "BW": 9, "HI": -2, "AZ": 1}
TOWN_COORDINATES = [(43.45, -80.5), (-16.8, 180.0), (51.5, 0.0), (89.996, 30.0)]
EDGE_CASE_POSITIONS = [
    (None, None),
    (43.45, None),
    (91.0, 0.0),
    (0.0, 181.0),
    (0.0, 0.0),
    (90.0, 0.0),
    (43.45, -80.5),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "Chain",
    "chain",
    'say "hi", \\ ok',
    "two\r\nlines\n",
    "жук 🐞",
    "null",
    "#1",
]
USER_IDS = [f"u{number}" for number in range(30)] + ["U1", "b1", "é"]
BUSINESS_IDS = [f"b{number}" for number in range(sum(STATE_SIZES.values()) - 2)] + [
    "B1",
    "u1",
]

MALFORMED_JSON = [
    None,
    "",
    "  ",
    "[]",
    "3",
    '"text"',
    "null",
    '{"business_id": "b1"',
    '{"a": 1} {"b": 2}',
    '{"a": 1}]}',
]
EDGE_CASE_JSON_VALUES = [
    None,
    "4",
    3.5,
    4.0,
    True,
    -7,
    0,
    2**31,
    2**31 - 1,
    [],
    [1, "ü"],
    {},
    {"deep": {"er": 1}},
    "",
]
INVALID_NUMBERS = ["", "NaN", "0x1F", "1d", "٣"]
EDGE_CASE_NUMBERS = [
    " 5 ",
    "+3",
    "-0",
    "007",
    "3.0",
    "-2.7",
    ".5",
    "1e2",
    "1e999",
    "2147483648",
    *INVALID_NUMBERS,
]


def write_edge_case_tables(folder) -> str:
    for name, records in generate_edge_case_records().items():
        write_table(folder, name, records)
    return str(folder)


def generate_edge_case_records() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "businesses": _generate_businesses(rng),
        "users": _generate_users(rng),
        "reviews": _add_duplicates(rng, _generate_reviews(rng)),
        "checkin_grids": _add_duplicates(rng, _generate_checkin_grids(rng)),
        "stored_scores": _generate_scores(rng),
        "json_lines": _generate_json_lines(rng),
        "csv_lines": _generate_csv_lines(rng),
        "pings": sorted(
            _add_duplicates(rng, _generate_pings(rng)),
            key=lambda ping: ping["received_at"],
        ),
        "page_requests": _add_duplicates(rng, _generate_requests(rng)),
        "state_zones": [
            {"state": state, "hour_offset": offset}
            for state, offset in STATE_HOUR_OFFSETS.items()
        ],
        "scoring_users": [
            {"user_id": user_id} for user_id in ("u1", "u1", "U1", "u2", None, "nobody")
        ],
    }


def _maybe_edge_case(
    draw: random.Random, default, edge_cases: list, probability: float = 0.2
):
    return draw.choice(edge_cases) if draw.random() < probability else default


def _add_duplicates(draw: random.Random, records: list[dict]) -> list[dict]:
    """Duplicate a sample of the records and add skew by repeating one until it makes up about a third of the table."""
    with_duplicates = (
        records
        + draw.sample(records, len(records) // 10)
        + [records[1]] * (len(records) // 2)
    )
    return draw.sample(with_duplicates, len(with_duplicates))


def _random_position(draw: random.Random) -> dict:
    latitude, longitude = draw.choice(TOWN_COORDINATES)
    jittered = (
        min(90.0, latitude + draw.uniform(-0.01, 0.01)),
        (longitude + draw.uniform(-0.01, 0.01) + 180) % 360 - 180,
    )
    return dict(
        zip(
            ("latitude", "longitude"),
            _maybe_edge_case(draw, jittered, EDGE_CASE_POSITIONS),
            strict=True,
        )
    )


def _random_user_id(draw: random.Random) -> str:
    return _maybe_edge_case(draw, draw.choice([*USER_IDS, "stranger"]), ["u1"], 1 / 3)


def _random_business_id(draw: random.Random) -> str:
    return _maybe_edge_case(
        draw, draw.choice([*BUSINESS_IDS[:60], "B1", "u1", "gone"]), ["b1"], 1 / 3
    )


def _generate_businesses(draw: random.Random) -> list[dict]:
    states = [state for state, size in STATE_SIZES.items() for _ in range(size)]
    return [
        {
            "business_id": business_id,
            "state": state,
            **{
                column: draw.choice(EDGE_CASE_TEXTS)
                for column in ("name", "full_address", "city")
            },
            **_random_position(draw),
            "stars": draw.choice([None, 1.0, 3.5, 4.25, 10.0]),
            "review_count": draw.choice([None, 0, 12]),
            "is_open": draw.choice([None, True, True, False]),
        }
        for business_id, state in zip(
            BUSINESS_IDS, draw.sample(states, len(states)), strict=True
        )
    ]


def _generate_users(draw: random.Random) -> list[dict]:
    def random_place() -> dict:
        return {
            "name": draw.choice(EDGE_CASE_TEXTS),
            "address": draw.choice(EDGE_CASE_TEXTS),
            **_random_position(draw),
        }

    def generate_favourites() -> list[dict]:
        duplicate_place = random_place()
        return [
            duplicate_place,
            random_place(),
            random_place(),
            random_place(),
            duplicate_place,
        ]

    return [
        {
            "user_id": user_id,
            "name": draw.choice(EDGE_CASE_TEXTS),
            "member_since": draw.choice([None, "2015-03"]),
            "favourites": (
                generate_favourites()
                if user_id == "u1"
                else _maybe_edge_case(draw, generate_favourites(), [None, [], [None]])
            ),
        }
        for user_id in USER_IDS
    ]


def _generate_reviews(draw: random.Random) -> list[dict]:
    return [
        {
            "review_id": f"r{number}",
            "user_id": _random_user_id(draw),
            "business_id": _random_business_id(draw),
            "stars": _maybe_edge_case(draw, draw.randint(1, 5), [None, 0, 7], 0.1),
            "review_date": _maybe_edge_case(
                draw,
                f"202{draw.randint(3, 4)}-01-15",
                [None, "", "2024-02-30", "2024-1-5"],
            ),
            "votes_cool": draw.choice([None, 1]),
            "loaded_at": START_TIME
            - timedelta(
                days=_maybe_edge_case(draw, 1, [300], 0.05), hours=draw.randint(0, 48)
            ),
        }
        for number in range(900)
    ]


def _generate_checkin_grids(draw: random.Random) -> list[dict]:
    def generate_counts() -> dict:
        populated_columns = draw.sample(GRID_COLUMNS, draw.choice([0, 3, 40]))
        return {
            column: draw.choice([0, 1, 1, 9, 2**31 - 1]) for column in populated_columns
        }

    return [
        {"business_id": business_id, **generate_counts()}
        for business_id in [*BUSINESS_IDS[:45], "gone"]
    ]


def _generate_scores(draw: random.Random) -> list[dict]:
    pairs = [("u1", business_id) for business_id in BUSINESS_IDS] + [
        (_random_user_id(draw), _random_business_id(draw)) for _ in range(300)
    ]
    scores = [
        Decimal(text)
        for text in ("-0.50", "0.99", "1.00", "4.10", "4.10", "5.00", "5.01")
    ]
    return [
        {"user_id": user_id, "business_id": business_id, "score": draw.choice(scores)}
        for user_id, business_id in dict.fromkeys(pairs)
        if user_id != "u3"
    ]


def _generate_json_record(draw: random.Random, dataset: str) -> dict:
    def corrupt_fields(**fields) -> dict:
        return {
            key: _maybe_edge_case(draw, fields[key], EDGE_CASE_JSON_VALUES, 0.1)
            for key in fields
            if draw.random() > 0.03
        }

    if dataset == "review":
        user_id = _maybe_edge_case(
            draw, _random_user_id(draw), ["newcomer", "Newcomer"], 0.3
        )
        ids = {
            "review_id": f"r{draw.randint(880, 920)}",
            "user_id": user_id,
            "business_id": _random_business_id(draw),
        }
        return corrupt_fields(
            **ids,
            stars=draw.randint(1, 5),
            date="2024-06-01",
            votes=corrupt_fields(cool=1, funny=2, useful=3),
        )
    if dataset == "user":
        return corrupt_fields(
            user_id=_random_user_id(draw),
            name=draw.choice(EDGE_CASE_TEXTS),
            member_since="2020-01\n",
        )
    if dataset == "checkin":
        counts = {
            key: draw.randint(0, 9)
            for key in [*draw.sample(GRID_KEYS, 30), "24-0", "03-1", "3-7"]
        }
        return corrupt_fields(
            business_id=_random_business_id(draw), checkin_info=corrupt_fields(**counts)
        )
    attributes = {
        "Price Range": 2,
        "PriceRange": 3,
        "price range": 4,
        "Good For Kids": True,
        "Parking": {"lot": False},
    }
    return corrupt_fields(
        business_id=_random_business_id(draw),
        name=draw.choice(EDGE_CASE_TEXTS),
        state=draw.choice(list(STATE_SIZES)),
        **_random_position(draw),
        stars=4,
        review_count=3,
        open=True,
        categories=["Café", None],
        hours={"Monday": corrupt_fields(open="08:00")},
        attributes=corrupt_fields(**attributes, Diet={"menu": {"dishes": 12}}),
    )


def _generate_json_lines(draw: random.Random) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "dataset": dataset,
            "exported_at": START_TIME + timedelta(days=draw.randint(0, 2)),
            "line": _maybe_edge_case(
                draw,
                json.dumps(_generate_json_record(draw, dataset)),
                MALFORMED_JSON,
                0.15,
            ),
        }
        for line_id, dataset in enumerate(
            ["review", "business", "user", "checkin"] * 100
        )
    ]


def _generate_csv_lines(draw: random.Random) -> list[dict]:
    def random_number(default: str) -> str:
        return _maybe_edge_case(draw, default, EDGE_CASE_NUMBERS, 0.15)

    def random_quoted_text() -> str:
        return (
            '"'
            + (draw.choice([*EDGE_CASE_TEXTS, "it\\'s"]) or "").replace('"', '""')
            + '"'
        )

    def generate_record(dataset: str) -> dict:
        user_id, business_id = (
            _maybe_edge_case(draw, generate_id(draw), ["", '""'], 0.05)
            for generate_id in (_random_user_id, _random_business_id)
        )
        votes = {
            f"votes_{kind}": random_number("1") for kind in ("cool", "funny", "useful")
        }
        review = {
            "review_id": f"r{draw.randint(880, 920)}",
            "stars": random_number("4"),
            "date": random_quoted_text(),
            **votes,
        }
        position = {"latitude": random_number("1.5"), "longitude": random_number("2")}
        listing = {
            "stars": random_number("3.5"),
            "review_count": random_number("9"),
            "open": draw.choice(["TRUE", "False", "1"]),
        }
        return {
            "review": {"user_id": user_id, "business_id": business_id, **review},
            "business": {
                "business_id": business_id,
                "name": random_quoted_text(),
                **position,
                **listing,
            },
            "user": {
                "user_id": user_id,
                "name": random_quoted_text(),
                "member_since": random_quoted_text(),
            },
            "checkin": {
                "business_id": business_id,
                "day": random_number("6"),
                "hour": random_number("23"),
                "checkin": random_number("3.0"),
            },
            "points": {
                "id": random_quoted_text(),
                "stars": random_number("4.50"),
                "lat": random_number("43.4"),
                "lon": random_number("-80.5"),
            },
        }[dataset]

    lines = []
    for line_id, dataset in enumerate(
        ["review", "business", "user", "checkin", "points"] * 100
    ):
        fields, file_no = list(generate_record(dataset).items()), draw.randint(0, 1)
        header, line = (
            ",".join(part)
            for part in zip(*(fields[::-1] if file_no else fields), strict=True)
        )
        line = _maybe_edge_case(
            draw,
            line,
            [
                "",
                ",,,",
                f"{line},extra",
                line.rpartition(",")[0],
                f'"{line}',
                f'x"y{line}',
            ],
        )
        source = {
            "dataset": dataset,
            "file_name": f"{dataset}-{file_no}.csv",
            "header": header,
        }
        lines.append({"line_id": line_id, **source, "line": line})
    return lines


def _generate_pings(draw: random.Random) -> list[dict]:
    pings = []
    for ping_id in draw.sample(range(1500), 1500):
        ts = START_TIME + timedelta(minutes=5 * draw.randint(0, 100))
        delay = timedelta(
            seconds=draw.choice([0, 1, 600, 3000, 3600, 3601, 90_000, -120])
        )
        timestamps = {"ts": ts, "received_at": ts + delay}
        pings.append(
            {
                "ping_id": ping_id,
                "user_id": _random_user_id(draw),
                **timestamps,
                **_random_position(draw),
            }
        )
    return pings


def _generate_requests(draw: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": START_TIME + timedelta(hours=draw.randint(0, 99)),
            "user_id": _maybe_edge_case(
                draw, _random_user_id(draw), [None, "", " u1", "u3", "u1' OR '1'='1"]
            ),
            "state": draw.choice(list(STATE_SIZES)),
            "business_id": _maybe_edge_case(draw, _random_business_id(draw), [None]),
        }
        for request_id in range(150)
    ]
