"""Small edge-case tables with nulls, ties, duplicates, boundary timestamps and skewed keys holding a third of the rows.

All names, contact details and malformed strings are synthetic test data.
"""

from datetime import date, timedelta
from random import Random

from fleetledger.sources.schemas import RENTAL_FIELDS
from tests.helpers import at

# Midnights, a leap day, the models' cutoffs, and times skipped or repeated by US daylight saving transitions.
BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "2024-01-01 00:00",
        "2024-02-29 23:59:59.999999",
        "2024-03-10 02:30",
        "2024-06-30 18:00",
        "2024-11-03 01:30",
        "2024-12-31 23:00",
        "2025-03-09 02:00:00.5",
        "2025-07-01 00:00",
        "2025-07-07 00:00",
        "2025-10-01 00:00",
        "2025-11-30 00:00",
    )
]
TICK = timedelta(microseconds=1)
DURATIONS = [
    timedelta(hours=hours) + offset
    for hours in (-3, 0, 1, 24, 48, 72)
    for offset in (-TICK, 0 * TICK, TICK)
]
AMOUNTS = [
    0.0,
    -25.5,
    0.01,
    0.1,
    0.2,
    0.3,
    25.5,
    30.0,
    30.0,
    30.0,
    45.25,
    60.0,
    19999.99,
]
TEXTS = [
    "",
    " ",
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "Île 🚐",
]

ID_TEXTS = [
    "",
    "  ",
    "007",
    " 12 ",
    "9" * 18,
    "9" * 19,
    "-3",
    "+3",
    "1.0",
    "１２",
    "12\n",
    "\t12",
    "N/A",
    "NULL",
]
AMOUNT_TEXTS = [
    "",
    "-0.5",
    "12",
    "12.",
    ".5",
    "1e3",
    "NaN",
    "1,5",
    "5 €",
    "--1",
    " 3.14159 ",
    "0" * 40 + "1",
]
TIME_TEXTS = [
    "",
    "2024-02-29T23:59:59.999999",
    "2025-02-29 10:00:00",
    "2024-03-10 02:30:00",
    "2024-05-01 24:00:00",
    "2024-05-01 10:00:60",
    "2024-05-01 10:00:00.1234567",
    "2024-05-01 10:00:00.",
    "2024-05-01 10:00:00Z",
    "2024-05-01",
    "2024-5-1 10:00:00",
    "01/05/2024 10:00",
    "0000-01-01 00:00:00",
    "1969-12-31 23:59:58.5",
    " 2024-05-01 08:00:00.25 ",
]
HEADERS = [
    ",".join(RENTAL_FIELDS),
    " , ".join(RENTAL_FIELDS).upper(),
    ",".join(reversed(RENTAL_FIELDS)),
    "rental_id,notes,total_amount,Rental_Id,,notes",
    "rental_start_time",
    "",
]


def generate_edge_case_tables(seed: int = 0, size: int = 900) -> dict[str, list[dict]]:
    rng = Random(seed)
    rentals = _generate_rentals(rng, size)
    return {
        "rental_transactions": rentals,
        "users": _users(rng),
        "vehicles": _generate_vehicles(rng),
        "locations": _generate_locations(rng),
        "rental_corrections": _corrections(rng, rentals),
        "rental_uploads": _generate_uploads(rng, size),
        "rental_file_lines": _generate_file_lines(rng, size),
        "vehicle_service_periods": _generate_service_periods(rng, 90),
    }


def _with_random_nulls(rng: Random, row: dict, chance: float = 0.06) -> dict:
    return {
        name: None if rng.random() < chance else value for name, value in row.items()
    }


def _random_skewed_int(rng: Random, upper_bound: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(-1, upper_bound)


def _generate_rental_fields(rng: Random, id_upper_bound: int) -> dict:
    start = rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(
        [*DURATIONS, *(timedelta(weeks=n) for n in range(-9, 4))]
    )
    fields = (
        _random_skewed_int(rng, id_upper_bound),
        _random_skewed_int(rng, 70),
        _random_skewed_int(rng, 30),
        _random_skewed_int(rng, 12),
        _random_skewed_int(rng, 14),
        start,
        start + rng.choice([*DURATIONS, timedelta(seconds=0.75), timedelta(days=70)]),
        rng.choice(AMOUNTS),
    )
    return _with_random_nulls(rng, dict(zip(RENTAL_FIELDS, fields)))


def _generate_rentals(rng: Random, size: int) -> list[dict]:
    rows = [dict.fromkeys(RENTAL_FIELDS)] * 2 + [
        _generate_rental_fields(rng, size) for _ in range(size)
    ]
    rows += rng.choices(rows, k=size // 8) + [rows[-1]] * (size // 8)
    rows = [
        row
        | {
            "received_at": (row["rental_end_time"] or BOUNDARY_TIMESTAMPS[3])
            + rng.choice(DURATIONS)
        }
        for row in rows
    ]
    return rows + rows[: size // 20]


def _corrections(rng: Random, rentals: list[dict]) -> list[dict]:
    delays = [
        timedelta(days) + offset
        for days in (-1, 0, 30)
        for offset in (-TICK, 0 * TICK, TICK)
    ]
    rows = []
    for correction_id, target in enumerate(rng.choices(rentals[:80], k=120)):
        change_type = rng.choice(["upsert", "upsert", "delete", "DELETE"])
        rental_id = (
            -5 - correction_id % 3
            if target["rental_id"] is None
            else target["rental_id"]
        )
        changed_at = target["received_at"] + rng.choice(delays)
        change = {
            "correction_id": correction_id,
            "change_type": change_type,
            "changed_at": changed_at,
        }
        rows.append(
            ({} if change_type == "delete" else _generate_rental_fields(rng, 1))
            | change
            | {"rental_id": rental_id}
        )
    return rows + rng.choices(rows, k=20)


def _users(rng: Random) -> list[dict]:
    def generate_user() -> dict:
        mailbox, phone, licence = (rng.randrange(150) for _ in range(3))
        return {
            "full_name": rng.choice(TEXTS),
            "email": rng.choice(
                [
                    f"u{mailbox}@mail.example",
                    f" U{mailbox}@MAIL.example ",
                    rng.choice("éÉ "),
                ]
            ),
            "phone": rng.choice(
                [
                    f"+999 {phone}",
                    f"(999)-{phone}",
                    f"999{phone}",
                    "n/a",
                    "+999 000 000",
                ]
            ),
            "licence_number": rng.choice(
                [f"zq{licence}", f"ZQ{licence} ", f"999{licence}"]
            ),
            "signup_date": date(2024, 1, 1) + timedelta(rng.randrange(400)),
        }

    return [
        {"user_id": user_id} | _with_random_nulls(rng, generate_user())
        for user_id in range(200)
        if user_id % 9 != 4
    ]


def _generate_vehicles(rng: Random) -> list[dict]:
    def generate_vehicle() -> dict:
        return {
            "vehicle_type": rng.choice(
                ["suv", " SUV ", "van", "Van", "economy", "", "  "]
            ),
            "brand": rng.choice(TEXTS),
            "model_year": rng.choice([0, 2015, 2024]),
            "description": rng.choice(TEXTS) * rng.choice([1, 3000]),
        }

    rows = [
        {"vehicle_id": i} | _with_random_nulls(rng, generate_vehicle())
        for i in range(40)
        if i % 7 != 3
    ]
    return rows + rows[:5]


def _generate_locations(rng: Random) -> list[dict]:
    def generate_location(location_id: int) -> dict:
        return {
            "location_name": TEXTS[location_id % len(TEXTS)],
            "city": rng.choice(["Ash", "ash", "", "two\nlines"]),
            "region_name": rng.choice(["North", "South"]),
            "latitude": rng.choice([10.0, rng.uniform(-80, 80)]),
            "longitude": rng.choice([20.0, rng.uniform(-180, 180)]),
        }

    return [
        {"location_id": i} | _with_random_nulls(rng, generate_location(i))
        for i in range(18)
        if i != 5
    ]


def _generate_field_text(rng: Random, name: str) -> str:
    if name.endswith("time"):
        valid_text = (
            f"2024-05-0{rng.randint(1, 2) + ('end' in name)} 0{rng.randint(8, 9)}:00:00"
        )
        edge_cases = TIME_TEXTS
    elif name == "total_amount":
        valid_text = str(rng.choice(AMOUNTS))
        edge_cases = AMOUNT_TEXTS
    elif name in RENTAL_FIELDS:
        valid_text = str(_random_skewed_int(rng, 9) + 1)
        edge_cases = ID_TEXTS
    else:
        return rng.choice(TEXTS)
    return rng.choice(edge_cases) if rng.random() < 0.12 else valid_text


def _generate_uploads(rng: Random, size: int) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "upload_date": date(2024, 5, 6)
            + timedelta(weeks=_random_skewed_int(rng, 8)),
        }
        | _with_random_nulls(
            rng,
            {name: _generate_field_text(rng, name) for name in RENTAL_FIELDS},
            chance=0.02,
        )
        for row_id in range(size)
    ]


def _generate_file_lines(rng: Random, size: int) -> list[dict]:
    def maybe_quote(text: str) -> str:
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.3 else text

    def generate_line(header: str) -> str:
        record = ",".join(
            maybe_quote(_generate_field_text(rng, name.strip().lower()))
            for name in header.split(",")
        )
        malformed_lines = [
            "",
            " ",
            header,
            record[:-7],
            record + ",",
            '"' + record,
            record + ',"' + 'x""' * 20_000 + '"',
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.15 else record

    line_counts = [size // 3, 0, *(rng.randint(1, 6) for _ in range(size // 10))]
    return [
        {
            "file_name": f"file_{file_index}.csv",
            "line_no": 3 * line_index + file_index % 2,
            "line_text": text,
        }
        for file_index, line_count in enumerate(line_counts)
        for header in [HEADERS[file_index % len(HEADERS)]]
        for line_index, text in enumerate(
            [header, *(generate_line(header) for _ in range(line_count))]
        )
    ][::-1]


def _generate_service_periods(rng: Random, size: int) -> list[dict]:
    def generate_period() -> dict:
        start = rng.choice(BOUNDARY_TIMESTAMPS).date() + timedelta(
            rng.choice([-400, -1, 0, 1])
        )
        end = start + timedelta(rng.choice([-5, 0, 1, 30, 31, 200, 30_000]))
        return _with_random_nulls(
            rng, {"in_service_date": start, "out_of_service_date": end}
        )

    return [
        {"vehicle_id": _random_skewed_int(rng, 60)} | generate_period()
        for _ in range(size)
    ]
