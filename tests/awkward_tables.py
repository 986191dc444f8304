"""Generate small random tables covering the edge cases the jobs must handle.

All content, including passwords and hashes, is synthetic test data. In each table, one hot key has
about a third of the rows, timestamps collide, and log records are duplicated and out of order.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_data_dir

NAMES = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "～",
    "\U0001f600",
    "x'y",
    '"q"',
    "b",
    "c",
    "d",
    "e",
]
CELLS = [
    "1",
    "2",
    "5",
    "5",
    "05",
    "+5",
    "-2",
    "0",
    "4.5",
    "n/a",
    " ",
    " 5",
    "5\r",
    "٥",
    str(2**31),
]
CAPACITIES = ["0", "1", "2", "3", "+2", "02", "-1", None, "", " 2", "2.0", str(2**63)]
MALFORMED_PAIRS = [
    "",
    " \t",
    "\r",
    "# 1 2",
    "1",
    "1 2 3",
    "-1 2",
    "1.0 2",
    f"1 {10**18}",
    "١ 2",
]
TEXTS = [None, "", "\n", "  ", " a  b \n\na\tb\r\n", "a b", "a b", "é É"]

# Published bcrypt test vectors.
KNOWN_HASHES = {
    "": "$2a$06$DCq7YPn5Rq63x1Lad4cll.TV4S6ytwfsfvkgY8jIucDrjc8deX1s.",
    "abc": "$2a$06$If6bvum7DFjUnE9p2uDeDu0YHzrHM6tf.iqN8.yx.jNN1ILEf7h0i",
    "U*U": "$2a$05$CCCCCCCCCCCCCCCCCCCCC.E5YPO9kmyuRGyh0XouQYb4YMJKvyOeW",
}
MALFORMED_HASHES = [
    None,
    "",
    KNOWN_HASHES["abc"][:-1],
    KNOWN_HASHES["abc"] + "\n",
    " " + KNOWN_HASHES["abc"],
    KNOWN_HASHES["abc"].replace("$2a$", "$2b$"),
    KNOWN_HASHES["abc"].replace("$06$", "$03$"),
    KNOWN_HASHES["abc"].replace("$06$", "$31$"),
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = Random(seed)
    students, capacities = room_logs(rng)
    return write_data_dir(
        folder,
        rating_lines=rating_lines(rng),
        rating_log=rating_log(rng),
        edge_lines=edge_lines(rng),
        label_lines=label_lines(rng),
        kv_log=kv_log(rng),
        replica_feed=replica_feed(rng),
        kv_history=kv_history(rng),
        student_log=students,
        capacity_log=capacities,
        credentials=credentials(rng),
        login_attempts=login_attempts(rng),
        documents=list(enumerate(TEXTS)),
    )


def rating_lines(rng: Random) -> list[tuple]:
    def generate_line() -> str:
        num_cells = rng.choice([0, 1, 3, 14, 14, 14, 14, 16])
        cells = [rng.choice(["", "5", rng.choice(CELLS)]) for _ in range(num_cells)]
        return ",".join([_skewed_choice(rng, NAMES), *cells])

    lines = [generate_line() for _ in range(40)] + [
        "",
        ",,,",
        ",5",
        *["hot,5,,5,1"] * 15,
    ]
    return list(zip(_ids(rng, len(lines)), rng.sample(lines, len(lines))))


def rating_log(rng: Random) -> list[tuple]:
    titles = NAMES + [f"t{i}" for i in range(20)]
    users = [2**40 + i for i in range(25)]
    ratings = [
        (
            _skewed_choice(rng, titles),
            _skewed_choice(rng, users),
            rng.choice([1, 4, 5, 5, None]),
        )
        for _ in range(300)
    ]
    sequel_ratings = [
        (f"{title} II", *rest) for title, *rest in ratings if rng.random() < 0.8
    ]
    single_user_ratings = [(f"solo{i}", users[0], 5) for i in range(14)]
    return _to_shuffled_log(rng, ratings + sequel_ratings + single_user_ratings)


def edge_lines(rng: Random) -> list[tuple]:
    vertices = [*range(150), 10**18 - 1, 2**53 + 1]
    edges = [(_skewed_choice(rng, vertices), rng.choice(vertices)) for _ in range(90)]
    edges += [(vertex, vertex + 1) for vertex in range(200, 260)] + [
        (300, 300),
        *[(7, 8)] * 20,
    ]
    lines = [_format_pair_line(rng, *edge) for edge in edges] + MALFORMED_PAIRS
    return list(zip(_ids(rng, len(lines)), rng.sample(lines, len(lines))))


def label_lines(rng: Random) -> list[tuple]:
    baseline = [
        (vertex, _skewed_choice(rng, range(100, 112))) for vertex in range(0, 400, 7)
    ]
    runs = {
        "baseline": baseline + rng.choice([[], [(7, 99)]]),
        "renamed": [(vertex, label * 2) for vertex, label in baseline],
        "é/ 100%": [(vertex, label // 2) for vertex, label in baseline[3:]]
        + [(14, 1), (999, 1)],
        "": [(vertex, label + vertex % 2 * 50) for vertex, label in baseline] * 2,
        "007": [],
    }
    lines = [
        (run, _format_pair_line(rng, *pair))
        for run, pairs in runs.items()
        for pair in pairs
    ]
    lines += [(run, line) for run in runs for line in MALFORMED_PAIRS] + [
        ("007", "same")
    ] * 30
    return [(line_id, *line) for line_id, line in zip(_ids(rng, len(lines)), lines)]


def kv_log(rng: Random) -> list[tuple]:
    values = ["", "v", "v", "w", "a,b\n", None]
    ops = ["put", "get", "get", "PUT"]
    calls = [
        (
            _random_timestamp(rng),
            rng.choice(ops),
            _skewed_choice(rng, NAMES),
            rng.choice(values),
        )
        for _ in range(300)
    ]
    early_calls = [
        (datetime(2024, 3, 4, tzinfo=UTC), *call[1:]) for call in calls[:100]
    ]
    return _to_shuffled_log(rng, early_calls + calls[100:])


def replica_feed(rng: Random) -> list[tuple]:
    keys = NAMES[3:] + [f"k{i}" for i in range(30)]
    records = [
        (
            _skewed_choice(rng, keys),
            rng.choice(["", "v", "w"]),
            rng.choice([None, rng.randint(-2, 40)]),
        )
        for _ in range(150)
    ]
    return _to_shuffled_log(rng, records + [("far", "v", 2**62)])


def kv_history(rng: Random) -> list[tuple]:
    keys = NAMES + [f"k{i}" for i in range(50)]
    calls = []
    for op_id in _ids(rng, 400):
        key = _skewed_choice(rng, keys)
        value = rng.choice([None, "", *map(str, range(30 if key == keys[0] else 4))])
        start = rng.randint(-20, 60) * 125_000 + rng.choice([0, 0, 9_000_000])
        end = rng.choice(
            [None, *(start + ticks * 125_000 for ticks in (-3, 0, 1, 1, 2, 2, 9))]
        )
        op = rng.choice(["put"] * 10 + ["get"] * 10 + ["scan"])
        calls.append(
            (op_id, _skewed_choice(rng, range(40)), op, key, value, start, end)
        )
    return calls


def room_logs(rng: Random) -> tuple[list[tuple], list[tuple]]:
    rooms = [*NAMES[:5], None]
    students = [
        (True, _skewed_choice(rng, [*NAMES, None]), _skewed_choice(rng, rooms))
        for _ in range(220)
    ]
    capacities = [
        (False, _skewed_choice(rng, [*rooms, "x", "y"]), rng.choice(CAPACITIES))
        for _ in range(60)
    ]
    log = _to_shuffled_log(
        rng,
        [
            (_random_timestamp(rng), *record)
            for record in rng.sample(students + capacities, 280)
        ],
    )
    return tuple(
        [
            (seq, ts, key, value)
            for seq, ts, is_student, key, value in log
            if is_student == is_student_log
        ]
        for is_student_log in (True, False)
    )


def credentials(rng: Random) -> list[tuple]:
    hashes = [*KNOWN_HASHES.values()] * 4 + MALFORMED_HASHES
    return [
        (i, rng.choice([None, "", "abc"]), password_hash)
        for i, password_hash in enumerate(hashes)
    ]


def login_attempts(rng: Random) -> list[tuple]:
    passwords = [*KNOWN_HASHES, "abc ", "abc\0", None]
    return [
        (attempt_id, _skewed_choice(rng, [*range(1, 22), None]), rng.choice(passwords))
        for attempt_id in _ids(rng, 150)
    ]


def _skewed_choice(rng: Random, choices):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _ids(rng: Random, count: int) -> list[int]:
    """Generate ascending, non-contiguous IDs that do not fit in 32 bits."""
    return sorted(rng.sample(range(2**40, 2**40 + 5 * count), count))


def _to_shuffled_log(rng: Random, records: list[tuple]) -> list[tuple]:
    log = [(seq, *record) for seq, record in zip(_ids(rng, len(records)), records)]
    log += rng.choices(log, k=len(log) // 10) + [rng.choice(log)] * 20
    return rng.sample(log, len(log))


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2024, 3, 3, tzinfo=UTC) + timedelta(
        minutes=20 * rng.randrange(16 * 72)
    )


def _format_pair_line(rng: Random, first: int, second: int) -> str:
    prefix, suffix = rng.choices(["", "", " ", "\t", "\r"], k=2)
    separator = rng.choice([" ", " ", "\t ", "\r", " 00" if second < 1000 else " "])
    return f"{prefix}{first}{separator}{second}{suffix}"
