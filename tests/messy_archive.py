"""Generate a small archive of edge-case rows. All data, including the malformed strings, is synthetic.

The keys are skewed: driver 1, constructor 1 and circuit 1 each account for about a third of the rows. Results include
duplicate entries and drivers in other teams' cars, ids are not chronological, and some foreign keys are orphaned.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

EDGE_CASE_TEXTS = [
    None,
    "",
    "\\N",
    "R",
    " 3 ",
    "2.0",
    "1.0",
    "NaN",
    "2.1e2",
    "198,442",
    "1:04:11",
    "-1.9",
    "1e12",
    "1d",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "\\N",
    "0:00.000",
    " 1:31.5 ",
    "91.5",
    "1:02:03",
    "a:b",
    "59:59.999",
    "-1:00",
]
STATUSES = [
    "Finished",
    "Finished",
    "Finished",
    "FINISHED",
    " Finished ",
    "unfinished",
    "+1 Lap",
    "Engine",
    "",
    None,
]
NAMES = [
    "Plain",
    ' padded, "quoted" ',
    "two\nlines",
    "back\\slash",
    "Šárka d'Été",
    "\\N",
    "",
]
DRIVERS, TEAMS = range(1, 13), range(1, 7)


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    races = _races(rng)
    race_ids = [
        race["race_id"]
        for race in races
        if (race["race_year"], race["race_round"]) < (2025, 7)
    ] + [999]
    results = _generate_results(rng, race_ids)
    return {
        "races": races,
        "results": results,
        "lap_times": _generate_lap_times(rng, race_ids),
        "qualifying": [
            {
                **row,
                "qualify_id": index,
                "quali_position": rng.choice([None, *range(1, 9)]),
            }
            | {stage: _time(rng) for stage in ("q1", "q2", "q3")}
            for index, row in enumerate(rng.choices(results, k=len(results)))
        ],
        "pit_stops": [
            {
                **row,
                "stop_number": stop,
                "lap": 9 * stop,
                "stop_ms": None if stop == 3 else 20_001 * stop,
            }
            for row in rng.choices(results, k=len(results))
            for stop in [rng.randint(1, 3)]
        ],
        "sprint_results": [
            {**row, "sprint_result_id": n}
            for n, row in enumerate(rng.choices(results, k=150))
        ],
        "driver_standings": _generate_standings(rng, race_ids, "driver_id", DRIVERS),
        "constructor_standings": [
            row
            | {"race_points": rng.choice([None, 0.0, 0.0, 7.5, 12.0, 43.0])}
            | {
                name: None
                for name in ("standings_points", "season_wins")
                if rng.random() < 0.1
            }
            for row in _generate_standings(rng, race_ids[1:], "constructor_id", TEAMS)
        ],
        "drivers": [
            {
                "driver_id": driver,
                **{
                    name: rng.choice(NAMES)
                    for name in ("driver_ref", "forename", "surname")
                },
            }
            for driver in DRIVERS[:-1]
        ],
        "constructors": [
            {
                "constructor_id": team,
                "constructor_ref": "ref",
                "constructor_name": NAMES[team],
                "nationality": nationality,
            }
            for team, nationality in zip(TEAMS, ["Élvan", "alder ", None, "", "\\N"])
        ],
        "race_weather": _generate_weather(rng, races),
        "api_responses": _generate_responses(rng),
    }


def _races(rng: random.Random) -> list[dict]:
    schedule = [
        (series, year, race_round)
        for series in (1, 2)
        for year in range(2020, 2026)
        for race_round in (1, 2, 4, 5, 6, 8)
    ]
    return [
        {
            "race_id": race_id,
            "series_id": series,
            "race_year": year,
            "race_round": race_round,
            "circuit_id": rng.randint(1, 3),
            "circuit_name": rng.choice([None, *NAMES]),
            "circuit_country": rng.choice([None, *NAMES]),
            "race_name": rng.choice(NAMES),
            "race_date": (
                None
                if rng.random() < 0.1
                else date(year, race_round + rng.randint(0, 2), 7)
            ),
        }
        for race_id, (series, year, race_round) in zip(
            rng.sample(range(1, 200), len(schedule)), schedule
        )
    ]


def _generate_results(rng: random.Random, race_ids: list[int]) -> list[dict]:
    entries = [
        (race, driver)
        for race in race_ids
        for driver in [1] * rng.randint(1, 7) + rng.choices(DRIVERS, k=8)
    ]
    rng.shuffle(entries)
    return [
        {
            "result_id": result_id,
            "race_id": race,
            "driver_id": driver,
            "constructor_id": (
                rng.choice(TEAMS) if rng.random() < 0.15 else (driver + 1) // 2
            ),
            "car_number": rng.choice(EDGE_CASE_TEXTS),
            "grid": rng.choice([None, 0, -1, *[position + 1] * 5, *range(1, 9)]),
            "finish_position": (
                rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.3 else str(position)
            ),
            "position_text": str(position),
            "position_order": position,
            "points": rng.choice([0.0, 0.0, 0.1, 0.2, 0.3, 12.5, 25.0]),
            "laps": 0 if race % 17 == 0 else rng.randint(0, 60),
            "fastest_lap": rng.choice([*EDGE_CASE_TEXTS, "7", "41"]),
            "fastest_lap_time": _time(rng),
            "fastest_lap_speed": rng.choice(
                [*EDGE_CASE_TEXTS, *(f"{rng.uniform(150, 450):.3f}" for _ in range(20))]
            ),
            "status_id": status_id,
            "status_text": STATUSES[status_id],
            "loaded_at": _random_load_timestamp(rng),
        }
        for result_id, (race, driver) in enumerate(entries, start=1)
        for position, status_id in [
            (rng.randint(1, 3 + driver // 2), rng.randrange(len(STATUSES)))
        ]
    ]


def _generate_lap_times(rng: random.Random, race_ids: list[int]) -> list[dict]:
    laps = [
        {
            "race_id": race,
            "driver_id": driver,
            "lap": lap,
            "lap_position": rng.choice([None, 1, 2, 3, 4, 5]),
            "lap_ms": rng.choice(
                [None, 4_000_000, *(rng.randint(80_000, 95_000) for _ in range(8))]
            ),
            "loaded_at": _random_load_timestamp(rng),
        }
        for race in rng.sample(race_ids, 45) + [998]
        for driver in [1, *rng.sample(DRIVERS[1:], 4)]
        for lap in rng.sample(range(-1, 140), rng.randint(1, 25 if driver == 1 else 8))
    ]
    return laps + rng.choices(laps, k=100) + laps[:1] * 500


def _generate_standings(
    rng: random.Random, race_ids: list[int], id_column: str, competitors: range
) -> list[dict]:
    return [
        {
            "race_id": race,
            id_column: competitor,
            "standings_points": rng.choice(
                [1200.0, *(float(rng.randint(0, 300)) for _ in range(9))]
            ),
            "standings_position": rng.choice(
                [None, 30, *[competitor] * 5, competitor + 1]
            ),
            "season_wins": rng.choice([0, 0, 1, 2, 90]),
        }
        for race in race_ids
        for competitor in competitors
        if rng.random() < 0.9
    ]


def _generate_weather(rng: random.Random, races: list[dict]) -> list[dict]:
    readings = [
        {
            **race,
            "observed_at": rng.choice(
                [
                    None,
                    year_start,
                    year_start - timedelta.resolution,
                    year_start.replace(month=6),
                ]
            ),
            "temperature": rng.choice([None, rng.uniform(5, 35), rng.uniform(5, 35)]),
            "precipitation": rng.choice([None, 0.0, 2.5]),
        }
        for race in rng.choices(races, k=90)
        for year_start in [datetime(race["race_year"], 1, 1, tzinfo=timezone.utc)]
    ]
    return readings + readings[:5]


def _generate_responses(rng: random.Random) -> list[dict]:
    timestamps = [
        "2024-03-10T02:30:00+00:00",
        "2024-03-10T05:45:10.25-03:30",
        "2023-12-31T23:59:59.999999Z",
    ]
    timestamps += ["2024-02-30T10:00:00+00:00", "2024-03-10T02:30:00", "soon"]
    keys = [1, 2, 3, 4, 2**62]
    numbers = [0, 21.5, -3, 1e-3]
    fields_by_endpoint = {
        "meetings": {
            "meeting_key": keys,
            "year": [2023, 2024],
            "meeting_name": NAMES,
            "location": NAMES,
        },
        "weather": {
            "session_key": keys,
            "date": timestamps,
            "air_temperature": numbers,
            "rainfall": numbers,
        },
        "sessions": {
            "session_key": range(20),
            "date_start": timestamps,
            "date_end": timestamps,
            "session_name": NAMES,
            "year": [2023, 2024],
            "gmt_offset": ["00:00:00", "-00:30:00", "+05:45:00", "3:00:00", "03:00"],
        },
        "laps": {
            "session_key": keys,
            "driver_number": keys,
            "lap_duration": numbers,
            "is_pit_out_lap": [True, False, 1],
            "segments_sector_1": [[], [2, None, 1], [1, "x"]],
        },
        "drivers": {"session_key": keys, "driver_number": keys, "full_name": NAMES},
    }

    def generate_record(endpoint: str) -> dict:
        return {
            name: rng.choice(
                field_values
                if rng.random() < 0.85
                else [None, "n/a", "12", 1.5, True, [1], {"a": 1}]
            )
            for name, field_values in fields_by_endpoint[endpoint].items()
            if rng.random() < 0.95
        }

    responses = []
    for response_id in range(1, 201):
        endpoint = rng.choice(list(fields_by_endpoint))
        valid_body = json.dumps(
            [generate_record(endpoint) for _ in range(rng.randint(1, 8))],
            ensure_ascii=rng.random() < 0.5,
        )
        edge_case_bodies = [
            None,
            "",
            "[]",
            valid_body[:-1],
            f"{valid_body} x",
            valid_body[:-1] + ", null]",
            "[1]",
            '{"detail": "none"}',
            "<html>",
        ]
        responses.append(
            {
                "response_id": response_id,
                "endpoint": endpoint,
                "params": f"{rng.choice(['meeting_key', 'meeting_key', 'session_key'])}={rng.choice([*keys, '01'])}",
                "attempt": 1,
                "http_status": rng.choice([200, 200, 200, 200, 422, 503, None]),
                "fetched_at": _random_load_timestamp(rng),
                "body": (
                    valid_body if rng.random() < 0.7 else rng.choice(edge_case_bodies)
                ),
            }
        )
    return responses


def _time(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_TIMES)
        if rng.random() < 0.3
        else f"1:{rng.uniform(10, 50):.3f}"
    )


def _random_load_timestamp(rng: random.Random) -> datetime:
    return datetime(2020, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=rng.uniform(0, 2190)
    )
