"""Generate small tables filled with edge-case values for each column.

All names, numbers, payloads and log lines are synthetic. The value pools are deliberately small to produce key
collisions, timestamp ties and values on window and limit boundaries.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.frames import make_arrow_table
from wardledger.schemas import SCHEMAS

SITES = [1, 1, 1, 2, 3, 4, 5, 6, 7, 5_000_000_000, None]
PATIENTS = [*range(8), -3, 12_345_678, 50_000_000_001, 2**63 - 1, None]
FLOAT_PATIENTS = [
    0.0,
    -0.0,
    1.0,
    2.0,
    3.0,
    -3.0,
    4.5,
    12_345_678.0,
    2.0**63,
    1e20,
    float("nan"),
    float("inf"),
    None,
]
GENDERS = ["F", "M", "f", " M ", "", "Unknown", None]
GIVEN_NAMES = ["Ama", "AMA ", "Amma", "Éma", "ema", "A😀a", "A", " ", "", None]
FAMILY_NAMES = ["Banda", "banda", "Bandá", "Bnda", "Baanda", "Phiri", "B", "", None]
BIRTHDATES = [
    date(2000, 2, 29),
    date(1990, 1, 1),
    date(1990, 1, 1),
    date(2008, 2, 29),
    date(2030, 1, 1),
    None,
]
STARTS = [
    *map(
        date.fromisoformat,
        ["2022-12-31", "2023-01-01", "2023-02-28", "2023-03-01", "2024-07-04"],
    ),
    None,
]
FREE_TEXT = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "back\\",
    "#1",
    "ŵé",
    "null",
    None,
]

EDGE_CASE_EVENT_TIMES = [
    *(
        f"2024-{day}"
        for day in (
            "01-01",
            "02-29",
            "03-10 02:30",
            "07-01",
            "09-01",
            "10-01",
            "11-03 01:30",
            "12-31",
        )
    ),
    *("2000-01-01", "2023-10-04", "2024-10-01", "2024-10-01", "2025-01-01"),
]
EDGE_CASE_ARRIVAL_TIMES = [
    "2023-11-14 20:01:30",
    "2024-07-01",
    "2024-10-01",
    "2024-10-02",
    "2024-10-08",
    "2024-12-15",
]
TIME_OFFSETS = [
    timedelta(minutes=m, microseconds=us)
    for m in (0, 0, 30, 60, 360)
    for us in (-1, 0, 0, 1)
]

FACILITIES = [
    (1, 'Hilltop "A", East ', "Clinic", "North", "Lakes", 2),
    (2, "mobile facility", "Post", None, "Lakes", 3),
    (3, "Health Facility ŵ", "Hospital", "North", None, 999),
    (4, None, None, None, None, 4),
    (5, "", "Post", "South", "Plains", 8),
    (8, "Loop A", "Post", "South", "Plains", 9),
    (9, "Loop B", "Post", "South", "Plains", 10),
    (10, "Loop C", "Post", "South", "Plains", 8),
    (5_000_000_000, "#Far\nAway", "Post", "North", "Plains", 1),
    *(
        (site, f"Chain {site}", "Post", "South", "Plains", site + 1)
        for site in range(20, 31)
    ),
]

RAW_DATE_STRINGS = [
    *(
        "2024-10-01",
        "2024-1-5",
        "2024-12-31",
        "2024-02-29",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "2023-02-29",
    ),
    *(
        "0000-01-01",
        "2024-13-01",
        "2024-10-01\n",
        " 2024-10-01",
        "2024-10-01 10:00",
        "2024-10",
        "٢٠٢٤-10-01",
        "",
        None,
    ),
]

PAYLOADS = [
    '{"groups": {"15-24": {"F": [1, 2], "M": []}, "50+": {"F": [2, 2, 12345678]}}}',
    '{\n "groups": {"0-14": {"M": [\n 3 ,\r\n\t4 ]}}, "merged": [[7,8],[9]], "note": "card [007], [000], [3 4]"}',
    '{"other": {"groups": 1}, "groups": {"": {"x y": [-3, 9223372036854775807]}}, "big": [99999999999999999999999]}',
    '{"groups": {"15-24": {"F": [5], "M": ["6"]}}}',
    '{"groups": {"15-24": {"F": [5], "M": [6.5]}, "50+": {"F": [6]}}}',
    '{"groups": {"15-24": {"F": [5], "M": [9223372036854775808]}}}',
    '{"groups": {"15-24": {"F": [5], "M": 6}}}',
    '{"groups": {"15-24": {"F": [5], "M": ""}}}',
    '{"groups": {"15-24": {"F": [[5]]}}}',
    '{"groups": {"15-24": [5], "50+": {"F": [6]}}}',
    '{"groups": [{"15-24": {"F": [5]}}]}',
    '[{"groups": {"15-24": {"F": [5]}}}]',
    '{"groups": {"15-24": {"F": [5]}}} and more',
    '{"groups": {"15-24": {"F": [5]}}}}',
    '{"groups": {"15-24": {"F": [5]}}',
    '{"groups": {"15-24": {"F": [5], "M": [6, 7',
    "{'groups': {'15-24': {'F': [5]}}}",
    '{"groups": {}, "damage": "x", "odd": [[1,], [,2], [-1, 2], [4.3], [٣]]}',
    '{"damage": "none", "closed": false, "groups": {"25-49": {"M": [0]}}}',
    "null",
    "",
    None,
]

HEADERS = [
    *["facility,site_id,patient_id,category,n_records,last_date"] * 4,
    "facility,patient_id,site_id,category,last_date,n_records",
    'category,"site_id",patient_id,facility,n_records,last_date',
    "facility,site_id,patient_id,category,n_records,last_date,extra",
    "facility,site_id,site_id,category,n_records,last_date",
    "",
]
CSV_LINES = [
    *["Hilltop,1,2,refill,3,2024-09-03"] * 3,
    "Hilltop,2,1,refill,2024-09-03,3",
    '"East, ""A"" ",1,007, padded ,1,2024-02-29',
    "mobile facility,2,5,,1,2024-09-30",
    "Health Facility ŵ,3,5,R1A,1,2024-9-30",
    ",1,3,refill,1,2024-09-18",
    '"",1,3,"",1,2024-09-18',
    "#5 back\\,1,3,refill,1,2024-09-18",
    "Hilltop,1,2,refill,3,2024-09-03,",
    "Hilltop,1,2,refill,3,2024-09-03,checked",
    "Hilltop,1,2,refill,3,2023-02-29",
    "Hilltop,1,2,refill,3,0000-01-01",
    "Hilltop,1,2.0,refill,n/a,2024-09-03",
    "Hilltop,1, 2,refill,-3,2024-09-03",
    "Hilltop,1,1234567890123456789,refill,3,2024-09-03",
    "Hilltop,1,2,refill",
    "Hilltop,1,2,refill,3,2024-09-03" + ",x" * 21_000,
    '"Hill\rtop",1,2,re\tfill\0,3,2024-09-03',
    "rows follow",
    "   ",
    ",,,,,",
    *HEADERS[3:5],
    "",
]
FILE_NAMES = [
    *(
        f"REPORT_{report}_{site}.results.csv"
        for report in (1, 2, 4)
        for site in (1, 2, 7, "01", 5_000_000_000)
    ),
    *(
        "REPORT_10_1.results.csv",
        "REPORT_1_1.results.csv.bak",
        "REPORT_1_x_y.results.csv",
        "REPORT_1_.results.csv",
    ),
    *("notes [1].txt", "report_1_3.results.txt"),
]

LOG_TIMES = [
    *(
        "2024-03-10 01:59:00,001",
        "2024-03-10 02:00:00,000",
        "2024-03-10 02:00:00,000",
        "2024-03-10 02:00:00,006",
    ),
    *(
        "2024-03-12 03:30:10,046",
        "2024-02-30 01:00:00,000",
        "2024-03-10 24:00:00,000",
        "2024-03-10 01:00:60,000",
    ),
]
LOG_MESSAGES = [
    *(
        f"{event} step={step} site=7"
        for event in ("begin", "done", "fail")
        for step in ("insert", "REPORT_1")
    ),
    *(
        "fail step=insert site=7 errno=1213",
        "fail step=insert site=007 errno=11213",
        "done step=x site=7 errno=1213",
    ),
    *(
        "begin step=insert site=7 ",
        "begin step=insert site=7\n",
        "Begin step=insert site=7",
        "begin step=é site=7",
    ),
    *(
        "begin step=insert site=1234567890123456789",
        "run closed",
        "run closed ",
        "a - B - c",
        "",
    ),
]


def write_tables(folder: Path, tables: dict[str, Sequence[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` to the folder as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table. Rows that share an ID are exact duplicates, as in the real tables."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_rows(
        count: int, make_row: Callable[[int], tuple], duplicates: bool = True
    ) -> list[tuple]:
        rows = [make_row(index) for index in range(count)]
        rows += rng.choices(rows, k=count // 4 if duplicates else 0)
        return rng.sample(rows, len(rows))

    def random_time_near(timestamps: Sequence[str]) -> datetime:
        return datetime.fromisoformat(pick(timestamps)) + pick(TIME_OFFSETS)

    def random_event_time() -> datetime | None:
        timestamp = random_time_near(EDGE_CASE_EVENT_TIMES) - timedelta(
            days=pick([0, 0, 0, 0, 29, 30, 31, 89, 90])
        )
        return timestamp if rng.random() < 0.95 else None

    def make_patient_details() -> tuple:
        national_id = pick(
            [
                None,
                "",
                " unknown",
                f" zz{rng.randrange(40)}",
                f"ZZ{rng.randrange(40)}",
                "zé",
                "ZÉ",
            ]
        )
        phone = pick([None, " ", f"0{rng.randrange(20)}", f"0{rng.randrange(20)} "])
        names = pick(GIVEN_NAMES), pick(FAMILY_NAMES)
        updated_at = pick([None, datetime(2024, 1, 1), datetime(2024, 3, 10, 2, 30)])
        return (
            pick(BIRTHDATES),
            *names,
            national_id,
            phone,
            pick(FREE_TEXT),
            pick(STARTS),
            updated_at,
        )

    def make_patient(index: int) -> tuple:
        return (
            index - 5,
            pick([*PATIENTS, *range(8, 30)]),
            pick(SITES),
            pick(GENDERS),
            *make_patient_details(),
        )

    def make_visit(index: int) -> tuple:
        visit_time = random_event_time()
        due_date = pick(
            [
                None,
                date(2024, 1, 1),
                *(
                    [visit_time.date() + timedelta(days=pick([0, 1, 2, 61]))]
                    if visit_time
                    else []
                ),
            ]
        )
        visit_type = pick([*["refill", "enrolment"] * 6, "Refill", *FREE_TEXT])
        base_fields = index, pick(PATIENTS), pick(SITES), pick(GENDERS)
        return (
            *base_fields,
            visit_time,
            visit_type,
            pick(FLOAT_PATIENTS),
            due_date,
            pick(FREE_TEXT),
            random_time_near(EDGE_CASE_ARRIVAL_TIMES),
        )

    def make_dispensing(index: int) -> tuple:
        days = pick([1, 1, 1, 2, 30, 61, 62, 900, 0, -30, None])
        return (
            index,
            pick(PATIENTS),
            pick(SITES),
            random_event_time(),
            pick(FREE_TEXT),
            days,
            random_time_near(EDGE_CASE_ARRIVAL_TIMES),
        )

    def make_lab_result(index: int) -> tuple:
        result = pick(
            [
                "999",
                "1000",
                "<1000",
                "<1001",
                ">5",
                " ldl ",
                "LDL\n",
                "< 40",
                "4.5",
                "9" * 19,
                "",
                None,
            ]
        )
        base_fields = index, pick(FLOAT_PATIENTS), pick(SITES), pick(GENDERS)
        return (
            *base_fields,
            random_event_time(),
            pick([*["viral_load"] * 5, "Viral_load", "", None]),
            result,
            random_time_near(EDGE_CASE_ARRIVAL_TIMES),
        )

    def make_outcome(index: int) -> tuple:
        outcome_type = pick(
            [
                *["transferred_out"] * 6,
                "died",
                "stopped",
                "untraceable",
                "Died",
                "",
                None,
            ]
        )
        return (
            index,
            pick(PATIENTS),
            pick(SITES),
            random_event_time(),
            outcome_type,
            pick(SITES),
            pick(PATIENTS),
            random_time_near(EDGE_CASE_ARRIVAL_TIMES),
        )

    def make_response(index: int) -> tuple:
        site = pick([1, 1, 2, 3, 4, 7, 77, 5_000_000_000])
        period = pick(
            [
                *[("2024-10-01", "2024-12-31")] * 3,
                ("2024-07-01", "2024-09-30"),
                ("2024-10-1", "2024-12-31"),
            ]
        )
        status = pick([500, None] if site == 4 else [200, 200, 200, 404, None])
        payload = None if site == 3 else pick(PAYLOADS)
        return (
            index,
            site,
            pick(["tx_ever", "tx_ever", "tx_curr", ""]),
            *period,
            status,
            random_time_near(EDGE_CASE_ARRIVAL_TIMES),
            payload,
        )

    def make_log_line(index: int) -> tuple:
        line = f"{pick(LOG_TIMES)} - {pick(['INFO', 'INFO', 'ERROR', 'info'])} - {pick(LOG_MESSAGES)}"
        return (
            index,
            pick([0, 0, 0, 1, rng.randrange(40)]),
            pick([*[line] * 8, line[:20], f"  {line}", ""]),
        )

    patients = generate_rows(160, make_patient)
    pulls = [
        (
            row[0],
            pick([*[str(row[1])] * 9, f"0{row[1]}"]),
            row[2],
            row[3] or "Unknown",
            *details,
            pull_number,
        )
        for pull_number in (2, 3, 7, 10)
        for row in dict.fromkeys(patients)
        for details in [pick([row[4:], row[4:], row[4:], make_patient_details()])]
        if row[1] is not None and rng.random() < 0.8 and (pull_number, row[2]) != (7, 2)
    ]
    report_lines = [
        (folder, name, index * 3 - 4, text)
        for folder in ("final_pull", "final_pull_prev_2024-10-21", "elsewhere")
        for name in rng.sample(FILE_NAMES, len(FILE_NAMES) - 2)
        for index, text in enumerate(
            [pick(HEADERS), *rng.choices(CSV_LINES, k=pick([0, 3, 30, 30]))]
        )
    ]
    syncs = [
        (
            site,
            datetime(2025, 1, 25) - timedelta(microseconds=pick([0, 1])),
            pick(["4.2", None]),
        )
        for site in (1, 1, 2, 3, 4, 5, 6, 8, 5_000_000_000, None)
    ]
    return {
        "facilities": FACILITIES,
        "site_syncs": syncs * 2,
        "report_requests": generate_rows(
            400,
            lambda n: (n, pick(SITES), pick(RAW_DATE_STRINGS), pick(RAW_DATE_STRINGS)),
            duplicates=False,
        ),
        "patients": patients,
        "patient_pulls": pulls + rng.choices(pulls, k=20),
        "visits": generate_rows(900, make_visit),
        "dispensings": generate_rows(600, make_dispensing),
        "lab_results": generate_rows(400, make_lab_result),
        "outcomes": generate_rows(200, make_outcome, duplicates=False),
        "api_responses": generate_rows(300, make_response, duplicates=False),
        "report_lines": rng.sample(report_lines, len(report_lines)),
        "run_log": generate_rows(500, make_log_line),
    }
