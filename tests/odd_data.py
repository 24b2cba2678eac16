"""Small edge-case tables with many ties, gaps and malformed values.

All data here, including the corrupted files, is synthetic.
"""

import datetime
import json
import random

from tests.support import event

MACS = ["A", "a", "B", "C", "D", "E", "F", "G", "H", "I", "J", "", None]
CHANNELS = ["One", "One", "Two", "Two", "Three", "ONE", "One ", "", " ", None, None]
CHANNELS += ['say "hi"', "tab\there", "two\nlines", "café", "café", "Ａ", "\U0001f4fa"]
PROGRAM_IDS = ["10", "11", "12", "13", "15", "011", "", "unknown", None]
EVENT_CODES = [
    "SCHANGE",
    "SBEAT",
    "SSTAND",
    "SSTAND",
    "SWAKE",
    "SVOL",
    "SNOSIG",
    "sstand",
    "",
    None,
]
GEO_LOCATIONS = [
    "1.5,-20.25",
    "1.6, -20.3",
    "1.62,-20.1,31",
    "-0.01,0",
    "45,100",
    "90,180",
    "-90,-180",
]
GEO_LOCATIONS += ["0,0", "999,999", "3.25", ",-21.5", "none,none", "", None]
INVALID_TIMESTAMPS = [
    "0000-00-00 10:00:00",
    "2024-02-30 10:00:00",
    "28/02/2024 10:00:00",
    "2024-03-01 ",
]
INVALID_TIMESTAMPS += [
    "2024-3-1 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
]
INVALID_TIMESTAMPS += ["2024-03-01 9:00:00"]
INVALID_TIMESTAMPS += [
    "2024-03-01 10:00:00.5",
    "2024-03-01 10:00:00\n",
    "+12024-03-01 10:00:00",
]

# Seconds between events, chosen to fall on both sides of the burst and session gap thresholds.
EVENT_GAPS_SECONDS = [0, 0, 1, 9, 30, 31, 60, 600, 900, 901]
START_TIME = datetime.datetime(2024, 2, 28)


def generate_edge_case_events(
    seed: int, sittings: int = 60, days: int = 5
) -> list[dict]:
    """Generate events for ``sittings`` viewing sessions, plus invalid and duplicate rows.

    Most sessions start just before midnight or a daypart boundary.
    """
    rng = random.Random(seed)
    rows = []
    for _ in range(sittings):
        mac = rng.choice(MACS)
        channel = rng.choice(CHANNELS)
        boundary_offset = datetime.timedelta(
            seconds=rng.choice([0, 1, 45, 60, 200, 3000])
        )
        timestamp = (
            START_TIME
            + datetime.timedelta(hours=6 * rng.randrange(1, 4 * days))
            - boundary_offset
        )
        for _ in range(rng.randrange(1, 16)):
            if rng.random() < 0.6:
                channel = rng.choice(CHANNELS)
            rows.append(_generate_edge_case_event(rng, mac, timestamp, channel))
            timestamp += datetime.timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
    rows += [
        event(rng.choice(MACS), timestamp, "One", program_id="77")
        for timestamp in INVALID_TIMESTAMPS
    ]
    rows += [
        {**rows[0], "eventdate": None},
        {**rows[1], "eventtime": None},
        dict.fromkeys(rows[0]),
    ]
    rows += rng.sample(rows, 10) + [
        {**row, "indextime": "5"} for row in rng.sample(rows, 10)
    ]
    rng.shuffle(rows)
    return rows


def _generate_edge_case_event(
    rng: random.Random, mac, timestamp: datetime.datetime, channel
) -> dict:
    epoch_millis = (
        int(timestamp.replace(tzinfo=datetime.timezone.utc).timestamp()) * 1000
    )
    index_time = str(epoch_millis + rng.choice([-5, 0, 7, rng.randrange(10**8)]))
    return event(
        mac,
        timestamp,
        channel,
        rng.choice(EVENT_CODES),
        program_id=rng.choice(PROGRAM_IDS),
        geo_location=rng.choice(GEO_LOCATIONS),
        sat=rng.choice(["S1", "S1", "S2", "", None]),
        ts=rng.choice(["0", "7", None]),
        indextime=rng.choice(
            [index_time, index_time, "999", "1000", "01000", "9" * 19, "pending", None]
        ),
    )


def generate_edge_case_event_files(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    events = generate_edge_case_events(seed, sittings=30)
    bodies = []
    for index in range(6):
        records = [_to_collector_record(rng, row) for row in events[index::6]]
        document = {
            "2024-03-01": records[::2],
            "node.7 é": [
                None,
                '{"mac": "quoted"}',
                *records[1::2],
                [{"mac": "nested"}],
                3,
            ],
            "meta": {"mac": "not in an array"},
            "text": '[{"mac": "quoted"}]',
            "backlog": None,
            "spare": [],
        }
        bodies.append(json.dumps(document, indent=1, ensure_ascii=index % 2 == 0))
    bodies += [
        bodies[0],
        bodies[1][:-40],
        bodies[2] + " x",
        "",
        "",
        " {}\n",
        "[]",
        "upload failed",
    ]
    return [
        (f"events_{index:02}.json", datetime.date(2024, 3, 1 + index % 3), body)
        for index, body in enumerate(bodies)
    ]


def _to_collector_record(rng: random.Random, row: dict) -> dict:
    """Convert an event to collector format: omit some nulls, unquote some numbers and add a field."""
    record = {
        name: value
        for name, value in row.items()
        if value is not None or rng.random() < 0.5
    }
    if record.get("indextime") in ("999", "1000") and rng.random() < 0.5:
        record["indextime"] = int(record["indextime"])
    return {**record, "tuner": {"mac": "inner"}}


EDGE_CASE_PROGRAMS = [
    ("10", "Evening News", "news"),
    ("10", "Evening News", "news"),
    ("11", "Alpha", "sport"),
    ("11", "Beta", None),
    ("12", None, "Drama "),
    ("13", 'Tab\t"Quote" ', ""),
    ("15", "Late News", "news"),
    ("16", "Morning News", "news"),
    ("", "Empty Id", "kids"),
    (None, "No Id", "film"),
]

_HEADER = "program_id\tprogram_name\tgenre"
_PROGRAM_FILE_VERSIONS = [
    ("p1.txt", 1, f"{_HEADER}\n10\tEvening News\tnews\n20\t New \n\n\tNo Id\n"),
    ("p2a.txt", 2, f"{_HEADER}\n30\tReplaced The Same Day\tfilm"),
    ("p2b.txt", 2, 'genre\tage\tprogram_id\r\nkids\t6\t11\r\n""\t\t010\r\n'),
    ("p3.txt", 4, f'{_HEADER}\n10\tEvening News\tnews\tx\n20\t"A\tB"\t\n20\t\n'),
    ("p4.txt", 5, f"{_HEADER}\n10\tEvening News\tnews\n\t\t\n"),
    ("p5.txt", 6, ""),
    ("p0.txt", 7, f"{_HEADER}\n10\tEvening News\tnews\n12\tNamed\tdrama\n"),
]
EDGE_CASE_PROGRAM_FILES = [
    (name, datetime.date(2024, 3, day), body)
    for name, day, body in _PROGRAM_FILE_VERSIONS
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    events = generate_edge_case_events(seed)
    out_of_range_events = [
        event("new", "2024-03-04 23:59:59", "Two"),
        event("A", "2024-02-26 08:00:00", "Two"),
    ]
    conflicting_events = [
        {**row, "chname": "Rival", "indextime": "9" * 18} for row in events[20:40]
    ]
    return {
        "raw_viewership_data": events,
        "next_delivery": generate_edge_case_events(seed + 1, sittings=15, days=6)
        + events[:20]
        + conflicting_events
        + out_of_range_events,
        "event_files": generate_edge_case_event_files(seed + 2),
        "program_mapping": EDGE_CASE_PROGRAMS,
        "program_files": EDGE_CASE_PROGRAM_FILES,
    }
