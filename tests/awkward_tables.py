"""Small input tables that cover permitted but unusual edge cases.

All data is synthetic, and the malformed text is corrupted on purpose. The data is skewed: one ad,
one viewer and one group of duplicates each account for a large share of the rows. Timestamps fall
on and around the jobs' thresholds, arrival times are out of order relative to `seq`, and numbers
reach the limits of their types. Watched shares are multiples of 1/64, so sums and ties are exact.
"""

import math
import random

from adgauge.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tests.builders import at

ARCHIVE_START_MS = 1_710_288_000_000
TOPIC_START_MS = ARCHIVE_START_MS + 5 * DAY_MS
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# The last two ads sort in opposite orders by code point and by UTF-16 code unit.
ADS = ["big"] * 8 + ["dull"] * 4 + ["a:b", "", " big", "BIG", "\uff5e", "\U0001f600"]
CATEGORIES = (
    ["news"] * 6
    + ["sports"] * 3
    + ["caf\u00e9", "cafe\u0301", "", "kids (6-12)", "all"]
)
VIEWERS = ["bot"] * 12 + ["", "big", " ", *(f"v{i}" for i in range(20))]
ARRIVAL_GAPS_MS = (
    [0] * 30
    + [1, 1000, 10_000, 10_001, MINUTE_MS] * 6
    + [10 * MINUTE_MS, 30 * MINUTE_MS]
)
DELAYS_MS = [0] * 8 + [
    1000,
    1001,
    -1,
    600_000,
    600_001,
    -600_000,
    -600_001,
    DAY_MS,
    DAY_MS + 1,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    ",,,,",
    "1,ad,news",
    "1,ad,news,",
    "soon,ad,news,v",
    " ,ad,news,v",
    "NaN,ad,news,v",
    "-Infinity,ad,news,v",
    "9223372036854775807,ad,news,v",
    "-9223372036854775808,ad,news,v",
    "1_000,ad,news,v",
    "\u0661,ad,news,v",
    "1,ad,news,v,,x",
    "1,ad,news,v, ",
    "1,ad,news,v,1e",
    "1,ad,news,v,\u00a01",
    '1,"a,b",news,v',
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Return shuffled rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "ad_events": _generate_events(rng),
        "ad_messages": _generate_messages(rng),
        "past_summaries": _generate_summaries(rng),
        "stored_profiles": _generate_profiles(rng),
        "report_lines": _generate_report_lines(rng),
        "job_runs": _generate_job_runs(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.03
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_watched_share(rng: random.Random, ad: str | None) -> float:
    share = (
        rng.randrange(8) / 64
        if ad == "dull"
        else rng.choice([-1, rng.randrange(65) / 64])
    )
    return _maybe_edge_case(
        rng, share, [math.nan, math.inf, -math.inf, -0.0, -0.5, 1.5, 100.0], 0.01
    )


def _generate_arrival_times(rng: random.Random, start_ms: int, count: int) -> list[int]:
    times = [start_ms]
    while len(times) < count:
        gap_ms = _maybe_edge_case(
            rng, rng.choice(ARRIVAL_GAPS_MS), [6 * HOUR_MS, 6 * HOUR_MS + 1], 0.005
        )
        times.append(times[-1] + gap_ms)
    return [_maybe_edge_case(rng, time, times) for time in times]


def _generate_events(rng: random.Random) -> list[tuple]:
    rows = []
    for i, arrival_ms in enumerate(
        _generate_arrival_times(rng, ARCHIVE_START_MS, 2000)
    ):
        ad = _maybe_edge_case(rng, rng.choice(ADS), [None, f"small{i % 9}"], 0.06)
        edge_case_times = [
            None,
            0,
            -5,
            LONG_MIN,
            LONG_MAX,
            4_102_444_799_999,
            4_102_444_800_000,
        ]
        rows.append(
            (
                (i - 100) ** 3,
                _maybe_edge_case(
                    rng, arrival_ms - rng.choice(DELAYS_MS), edge_case_times, 0.1
                ),
                ad,
                _maybe_edge_case(rng, rng.choice(CATEGORIES), [None], 0.1),
                _maybe_edge_case(rng, rng.choice(VIEWERS), [None]),
                _maybe_edge_case(rng, _generate_watched_share(rng, ad), [None], 0.002),
                at(arrival_ms, _maybe_edge_case(rng, 0, [1, 999])),
            )
        )
    resent_rows = [
        (LONG_MAX - i, *row[1:]) for i, row in enumerate(rng.sample(rows, 40))
    ]
    duplicate_row = (
        7,
        ARCHIVE_START_MS,
        "big",
        "news",
        "bot",
        0.25,
        at(ARCHIVE_START_MS),
    )
    return rows + resent_rows + rng.sample(rows, 60) + [duplicate_row] * 900


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows, offsets = [], [0, 2**62, -7]
    for i, arrival_ms in enumerate(_generate_arrival_times(rng, TOPIC_START_MS, 2500)):
        ad = _maybe_edge_case(rng, rng.choice(ADS), [f"new{i % 5}"])
        event_ms = arrival_ms - rng.choice(DELAYS_MS)
        edge_case_timestamps = [f" {event_ms}.9\t", "+1.7E12d", "-3.5", "9.2e18", ".5"]
        timestamp = _maybe_edge_case(rng, event_ms, edge_case_timestamps, 0.1)
        share = (
            str(_generate_watched_share(rng, ad))
            .replace("nan", "NaN")
            .replace("inf", "Infinity")
        )
        suffix = rng.choice(["", ",,", ",-1f"]) if share == "-1" else f",{share}"
        payload = (
            f"{timestamp},{ad},{rng.choice(CATEGORIES)},{rng.choice(VIEWERS)}{suffix}"
        )
        payload = _maybe_edge_case(
            rng, payload, [*MALFORMED_PAYLOADS, "1,big,news,v1,1,extra,field"], 0.05
        )
        payload = _maybe_edge_case(
            rng, payload, [row[4] for row in rows[-20:]] or [payload]
        )
        payload = _maybe_edge_case(
            rng, payload, [f"{TOPIC_START_MS},big,news,bot,0.5"], 0.25
        )
        shard = rng.choice([0, 0, 0, 1, 2])
        offsets[shard] += _maybe_edge_case(rng, 1, [2, 40])
        offset = offsets[shard] - _maybe_edge_case(rng, 0, [1, 2, 41, 700], 0.08)
        arrived_at = at(arrival_ms, _maybe_edge_case(rng, 0, [1, 999]))
        key = _maybe_edge_case(rng, ad, [None, "x"])
        rows.append((i**3 - 50, shard, offset, key, payload, arrived_at))
    return rows


def _generate_summaries(rng: random.Random) -> list[tuple]:
    rows = [
        (
            3 * i - 20,
            _maybe_edge_case(
                rng, ARCHIVE_START_MS - i, [0, -4, LONG_MIN, LONG_MAX], 0.1
            ),
            rng.choice(ADS),
            rng.choice([*CATEGORIES, None, None]),
            _maybe_edge_case(
                rng,
                rng.randrange(900) / 8,
                [10.0, None, math.nan, math.inf, -math.inf],
                0.2,
            ),
            _maybe_edge_case(rng, 200, [0, -200, 1, 199, 201], 0.2),
            at(ARCHIVE_START_MS + 977_001 * i, 999),
        )
        for i in range(300)
    ]
    return rows + rows[:30] + rows[:1] * 100


def _generate_profiles(rng: random.Random) -> list[tuple]:
    def generate_entry() -> tuple | None:
        values = (
            _maybe_edge_case(rng, rng.randrange(-3, 90), [None], 0.1) for _ in range(2)
        )
        return _maybe_edge_case(
            rng, (rng.choice([*CATEGORIES, None, "retired"]), *values), [None], 0.1
        )

    rows = [
        (
            2 * i - 9,
            rng.choice([*ADS, None, f"ended{i}"]),
            rng.choice([0, -8, ARCHIVE_START_MS - i]),
            _maybe_edge_case(
                rng, [generate_entry() for _ in range(rng.randrange(4))], [None], 0.1
            ),
            at(ARCHIVE_START_MS),
        )
        for i in range(300)
    ]
    return rows + rows[:30]


def _generate_job_runs() -> list[tuple]:
    before_midnight = at(ARCHIVE_START_MS - 90_000 + 999)
    return [
        (1, before_midnight, 2**31 - 1, 16, 64, 60_000, "heap"),
        (2, before_midnight, 1000, 16, 32, None, None),
        (3, at(ARCHIVE_START_MS), 1000, 8, 32, None, "null"),
        (4, before_midnight, 10, 1, 1, 1000, "disk"),
    ]


def _generate_report_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(400):
        offset_seconds = rng.choice([-90, -89, -60, -31, 0, 5, 35, 300, 301, 420])
        time_of_day = at(ARCHIVE_START_MS + 1000 * offset_seconds).strftime("%H:%M:%S")
        latency = rng.choice(
            [7, 7, -3, "-0", "007", 10**18 - 1, rng.randrange(100) + offset_seconds]
        )
        score = rng.choice(
            ["0.5", "3.5833333", "1.0E10", "9.9E99", "1.0E-99", "Infinity"]
        )
        line = f"({latency},{rng.choice(CATEGORIES)},{score},{time_of_day})"
        malformed = [
            None,
            "",
            line[:-1],
            line + "\n",
            line * 2,
            f"({10**18},a,0.5,{time_of_day})",
        ]
        malformed += [
            f"(1,a,NaN,{time_of_day})",
            "(1,a,0.5,24:00:00)",
            f"(1,two\nlines,0.5,{time_of_day})",
        ]
        rows.append(
            (
                i,
                rng.choice([1, 1, 1, 1, 2, 3, 99]),
                _maybe_edge_case(rng, line, malformed, 0.15),
            )
        )
    return rows
