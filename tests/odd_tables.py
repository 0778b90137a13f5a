"""Generate small versions of the standard tables covering the edge cases their schemas allow.

All values are synthetic test data, including the deliberately corrupted CSV text.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from wattpath.sources.tables import SCHEMAS, SEGMENT_COLUMNS

GRID_SIZE = 6
IDS = [
    -(2**63),
    2**63 - 1,
    0,
    -7,
    *(2**53 + 3 * n for n in range(GRID_SIZE * GRID_SIZE - 4)),
]
HUB = IDS[14]
ISLAND = (901, 902)
DEAD_END = 903
NOWHERE = 999
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
START_TIME = datetime(2025, 3, 30, 0, 30)

REGIONS = [
    ("centre", 12.995, 13.04, 55.495, 55.56, IDS[0], IDS[27]),
    ("metro", 12.9, 13.2, 55.4, 55.7, IDS[1], IDS[34]),
    ("province", -math.inf, math.inf, -1000.0, 1000.0, IDS[30], IDS[5]),
    ("standstill", 12.9, 13.2, 55.4, 55.7, NOWHERE, NOWHERE),
    ("cut off", 12.9, 13.2, 55.4, 55.7, IDS[2], ISLAND[0]),
    ("inside out", 14.0, 12.0, 56.0, 55.0, IDS[0], IDS[1]),
]
BAD_FIELDS = [
    "",
    "NaN",
    "Inf",
    "n/a",
    "1e999",
    '"1,5"',
    "12d",
    "0x1p3",
    "−3",
    "٣",
    "9" * 20,
    "7.0",
]
POLICIES = [
    "ucb",
    " UCB ",
    "Thompson",
    None,
    "",
    "  ",
    "ÅNG/öl=1%",
    "007",
    'say "go", +now',
]


def write_tables(folder: Path, **tables: list[tuple]) -> None:
    """Write the standard tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )


def write_empty_tables(folder: Path) -> None:
    write_tables(folder, map_regions=REGIONS)


def write_odd_tables(folder: Path) -> None:
    rng = random.Random(7)
    elevations = {
        id_: rng.choice([0, 0, 0, 8, 24]) for id_ in [*IDS, *ISLAND, DEAD_END]
    }
    segments = _make_segments(rng, elevations)
    trips, points = _make_trips(rng, segments)
    tables = {
        "road_segments": [
            (row[0], *(_maybe_corrupt(rng, value, 0.015) for value in row[1:]))
            for row in segments
        ],
        "segment_lines": _make_segment_lines(rng, segments),
        "export_lines": _make_export_lines(rng, segments),
        "junctions": _make_junctions(rng, elevations),
        "true_costs": [
            (row[0], _maybe_corrupt(rng, row[9] + rng.choice([0, 0, 2, 64])))
            for row in segments[9:]
        ],
        "stored_beliefs": _beliefs(rng, segments),
        "observations": _make_observations(rng, segments),
        "trips": trips,
        "trip_points": points,
        "route_requests": _make_requests(rng),
        "map_regions": list(REGIONS),
        "depots": [
            (HUB, "hub", 96.0),
            (IDS[0], None, 160.0),
            (IDS[1], "", math.inf),
            (NOWHERE, "x", 0.0),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    write_tables(folder, **tables)


def _maybe_corrupt(rng: random.Random, value, probability: float = 0.08):
    if rng.random() >= probability:
        return value
    return rng.choice(NON_FINITE_VALUES) if isinstance(value, float) else None


def _junction_coordinates(id_: int) -> tuple[float, float]:
    row, column = divmod(IDS.index(id_), GRID_SIZE) if id_ in IDS else (9, id_ - 895)
    return round(55.5 + row / 100, 2), round(13.0 + column / 100, 2)


def _make_segments(rng: random.Random, elevations: dict) -> list[tuple]:
    """Build a grid with tied costs, negative-cost edges and zero-cost cycles.

    The data is skewed: a third of the rows share one junction pair.
    """
    pairs = [(IDS[n], IDS[n + 1]) for n in range(len(IDS)) if (n + 1) % GRID_SIZE]
    pairs += [*zip(IDS, IDS[GRID_SIZE:]), ISLAND]
    pairs += [(b, a) for a, b in pairs if rng.random() < 0.9]
    pairs += [(HUB, HUB), (IDS[7], IDS[7]), (IDS[35], DEAD_END), *[(HUB, IDS[15])] * 60]
    segment_ids = rng.sample(range(-20, 400), len(pairs) - 1) + [2**63 - 1]
    rows = []
    for segment_id, (a, b) in zip(segment_ids, pairs):
        base_cost = rng.choice([0, 16, 16, 16, 32])
        cost = float(base_cost + elevations[b] - elevations[a])
        speed = rng.choice([30.0, 50.0])
        time = rng.choice([-1.0, 4.0, 4.0, 8.0])
        rows.append(
            (
                segment_id,
                a,
                b,
                *_junction_coordinates(a),
                *_junction_coordinates(b),
                6.0 * base_cost + 1,
                speed,
                cost,
                time,
            )
        )
    return rows


def _make_junctions(rng: random.Random, elevations: dict) -> list[tuple]:
    rows = [
        (
            id_,
            *_junction_coordinates(id_),
            _maybe_corrupt(rng, float(elevation)),
            rng.choice([0, 0, 3, 40, None]),
            'Öl, "x"\n',
        )
        for id_, elevation in list(elevations.items())[1:]
    ]
    return [
        *rows,
        (950, *_junction_coordinates(HUB), 1.0, 3, None),
        (951, *_junction_coordinates(HUB), 1.0, 5, None),
    ]


def _beliefs(rng: random.Random, segments: list[tuple]) -> list[tuple]:
    def make_variance():
        return _maybe_corrupt(rng, rng.choice([*[1.0, 4.0, 2.25] * 8, 0.0, -1.0]), 0.03)

    rows = [
        (
            *row[:3],
            _maybe_corrupt(rng, row[9], 0.03),
            make_variance(),
            make_variance(),
            2,
        )
        for row in segments[4:]
    ]
    reversed_edge = (segments[0][0], segments[0][2], segments[0][1], 50.0, 1.0, 1.0, 0)
    return [*rows, reversed_edge, (5000, IDS[3], IDS[33], 90.0, 1.0, 1.0, 0)]


def _make_observations(rng: random.Random, segments: list[tuple]) -> list[tuple]:
    rows = []
    for obs_id in range(1200):
        segment = segments[12] if obs_id % 3 == 0 else rng.choice(segments)
        ts = START_TIME + timedelta(minutes=30 * rng.randrange(8))
        rows.append(
            (
                obs_id,
                rng.choice([*[segment[0]] * 30, None, 5000, 6000]),
                rng.choice([None, 0, rng.randrange(70)]),
                rng.choice([1, 1, 1, 3, 3, 0, -2, None]),
                _maybe_corrupt(rng, segment[9] + rng.choice([-2.5, 0.25, 1.0, 24.0])),
                _maybe_corrupt(rng, ts),
                ts + timedelta(minutes=rng.choice([-5, 1, 30, 4000])),
            )
        )
    return [*rows, *rng.choices(rows, k=100), *[rows[5]] * 300]


def _make_trips(
    rng: random.Random, segments: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    trips, points = [], [(98, 1, None), (99, 5, HUB)]
    for trip_id in range(60):
        path = [HUB if trip_id % 3 == 0 else rng.choice(IDS)]
        for _ in range(150 if trip_id == 0 else rng.randrange(7)):
            successors = [row[2] for row in segments if row[1] == path[-1]]
            path.append(
                rng.choice(
                    successors
                    if successors and rng.random() < 0.97
                    else [NOWHERE, *IDS]
                )
            )
        source = _maybe_corrupt(rng, path[0])
        target = rng.choice([*[path[-1]] * 9, None, HUB])
        round_no = rng.choice([1, 1, 3, 3, 0, None])
        started_at = _maybe_corrupt(
            rng, START_TIME + timedelta(hours=rng.randrange(90))
        )
        trips.append(
            (trip_id, rng.choice(POLICIES), round_no, source, target, started_at)
        )
        seq_numbers = sorted(rng.sample(range(-200_000, 200_000, 2), len(path)))
        points += [(trip_id, seq_no, id_) for seq_no, id_ in zip(seq_numbers, path)]
        points.append((trip_id, seq_numbers[0] + 1, None))
    trips += [
        (70, "ucb", 1, HUB, IDS[2], START_TIME),
        (71, "ucb", 1, NOWHERE, NOWHERE, START_TIME),
    ]
    return trips, [*points, (71, 2**31 - 1, NOWHERE), *rng.choices(points, k=40)]


def _make_requests(rng: random.Random) -> list[tuple]:
    endpoints = [*IDS, *[HUB] * 18, *ISLAND, DEAD_END, NOWHERE, None]
    rows = [
        (
            n,
            rng.choice(endpoints),
            rng.choice(endpoints),
            _maybe_corrupt(rng, START_TIME + timedelta(minutes=2 * n)),
        )
        for n in range(120)
    ]
    return [
        *rows,
        (120, NOWHERE, NOWHERE, START_TIME),
        (121, None, None, START_TIME),
        *rows[:15],
    ]


def _make_csv_fields(rng: random.Random, values) -> list[str]:
    templates = [*["{}"] * 20, " {} ", '"{}"', ' " {} " ']
    return [
        (
            rng.choice(BAD_FIELDS)
            if rng.random() < 0.03
            else rng.choice(templates).format(value)
        )
        for value in values
    ]


def _make_segment_lines(rng: random.Random, segments: list[tuple]) -> list[tuple]:
    records = [row[1:] for row in rng.choices(segments, k=120)]
    records += [(HUB, NOWHERE, *record[2:]) for record in records[:4]]
    lines = [
        ",".join(_make_csv_fields(rng, row)) + rng.choice(["", "", ",extra,7"])
        for row in records
    ]
    lines += [
        ",".join(SEGMENT_COLUMNS),
        "",
        "  ",
        "\t",
        "1,2",
        "+1,-2,.5,5.,1E2,-1e-2,0,0,-0.0,1",
    ]
    return [
        (n, f"file_{n % 2}.csv", line)
        for n, line in enumerate([*lines, "junk " * 5000])
    ]


def _make_export_lines(rng: random.Random, segments: list[tuple]) -> list[tuple]:
    headers = {
        "plain.csv": ["", *SEGMENT_COLUMNS],
        "shuffled.csv": ["to_id", "street", *reversed(SEGMENT_COLUMNS[:-1]), "from_id"],
        "costless.csv": ["mean_consumption", *SEGMENT_COLUMNS[:8], "Mean_Consumption"],
    }
    lines = []
    for file_name, column_names in headers.items():
        header = ",".join(
            f' "{name}" ' if name == "from_x" else name for name in column_names
        )
        lines += [(file_name, header), (file_name, " ")]
        for row in rng.choices(segments, k=40):
            values = dict(zip(SEGMENT_COLUMNS, _make_csv_fields(rng, row[1:])))
            fields = [values.pop(name, '"Ölgatan, 3"') for name in column_names[1:]]
            lines.append(
                (file_name, ",".join(["5", *fields[: rng.choice([3, *[20] * 9])]]))
            )
        lines.append((file_name, header))
    return [(n, *line) for n, line in enumerate(lines)]
