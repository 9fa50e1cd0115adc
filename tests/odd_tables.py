"""Small edge-case tables with the data quality issues of real exports, plus more extreme ones.

All values are synthetic, and the corrupted ones are intentional. The log is heavily skewed toward
one course, one student and one duplicated row.
"""

import random
from datetime import timedelta
from pathlib import Path

from coursepulse import schemas
from tests.building import SEMESTER_START, csv_line, log, write_parquet

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

SCHEMAS = {
    "user_logs": schemas.RAW_LOG_SCHEMA,
    "departments": schemas.DEPARTMENT_SCHEMA,
    "log_updates": schemas.UPDATE_SCHEMA,
    "log_csv_lines": schemas.EXPORT_LINE_SCHEMA,
    "department_csv_lines": schemas.EXPORT_LINE_SCHEMA,
}

# The last two names sort differently by code point than by UTF-16 code unit.
DEPARTMENT_NAMES = [
    "Альфа",
    "альфа",
    "Альфа",
    None,
    "",
    "Бета ",
    'Ц, "Ц"',
    "я" * 255,
    "Ａ",
    "\U0001f600",
]
EDGE_CASE_AVERAGES = (
    "| |1,2,3|,5|5,|+1,5e1|-0,25| 2.5 |\t1|1\n|7d|NaN|Infinity|3,4E+50|3,4e38|0x1p3|１２|1\xa0|,|e5"
).split("|") + ["9" * 38, "9" * 39, None]
EDGE_CASE_DATES = (
    "|2024-06-31|29.02.2023|29.02.2024|0000-01-01|0001-01-01|2024-6-1| 2024-06-12|2024-06-12\n"
    "|30.12.2024|1582-10-10|2021-01-03|2024.06.12"
).split("|") + [None]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "я" * 255,
]
EDGE_CASE_CSV_FIELDS = (
    '""|" 7 "| +07 |\t7|7.0|1e3|-|٧|2147483648|-2147483648|9223372036854775808|a"b|"a"b|"a|1,5'
).split("|") + ["я" * 256, "\U0001f600" * 255, '"' + '""' * 255 + '"']


def write_edge_case_tables(base_dir: Path, seed: int = 1) -> str:
    """Write all five tables, each as three Parquet part files."""
    rng = random.Random(seed)
    logs = _generate_logs(rng)
    tables = {
        "user_logs": logs,
        "departments": [
            *enumerate(DEPARTMENT_NAMES, start=1),
            (LONG_MAX, "Last"),
            (50, "Unused"),
        ],
        "log_updates": _generate_updates(rng, logs),
        "log_csv_lines": _generate_log_lines(rng, logs),
        "department_csv_lines": _generate_department_lines(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            path = base_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet(path, rows[part::3], SCHEMAS[name])
    return str(base_dir)


def write_empty_tables(base_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(base_dir / f"{name}.parquet", [], schema)
    return str(base_dir)


def _generate_log_row(
    rng: random.Random, course: int, student: int, week: int, grade: str | None
) -> dict:
    def maybe_corrupt(value, edge_cases: list, probability: float = 0.05):
        return rng.choice(edge_cases) if rng.random() < probability else value

    row = log(
        maybe_corrupt(course, [None], 0.02),
        maybe_corrupt(student, [None], 0.02),
        maybe_corrupt(week, [None, 0, -3, 53, 64, INT_MAX, -INT_MAX - 1], 0.03),
        namer_level=maybe_corrupt(grade, [None, "5 ", "05", "", "н/я", "2", "5"]),
        name_vatt=maybe_corrupt("экзамен", EDGE_CASE_STRINGS, 0.3),
        depart=maybe_corrupt(course % 12, [None, 99, 98, 1, 4, LONG_MAX], 0.02),
        name_osno=maybe_corrupt(
            str(1 + student % 2), [None, "", " 1", "бюджет", "3"], 0.1
        ),
        name_formopril=maybe_corrupt("1", [None, "", "2"]),
        leveled=maybe_corrupt("1", [None, "2"], 0.5),
        num_sem=maybe_corrupt(2, [None, 10, -1], 0.6),
        kurs=maybe_corrupt(1 + student % 3, [None, 5]),
        date_vatt=maybe_corrupt(
            rng.choice(["2024-06-12", "01.03.2024"]), EDGE_CASE_DATES, 0.3
        ),
    )
    for counter_col, average_col in zip(schemas.COUNTERS, schemas.AVERAGES):
        count = rng.choice([0, 0, 0, 1, 2, rng.randint(0, 9)])
        row[counter_col] = maybe_corrupt(count, [None, None, -1, 900, INT_MAX], 0.08)
        row[average_col] = maybe_corrupt(
            rng.choice(["0", "1", "0,5", "0,3333"]), EDGE_CASE_AVERAGES, 0.04
        )
    return row


def _generate_logs(rng: random.Random) -> list[dict]:
    rows = [
        log(),
        log(),
        log(1, 777, 6),
        log(555, 1, 6, depart=98),
        log(555, 1, 7, depart=99),
    ]
    for student in [*range(-2, 45), 2**40, LONG_MAX]:
        programme_courses = [10 * (student % 3) + offset for offset in range(1, 6)]
        courses = (
            range(1, 90)
            if student == 7
            else [LONG_MAX, *rng.sample(programme_courses, 3)]
        )
        for course in courses:
            grade = rng.choice([None, "2", "3", "4", "5", "5"])
            last_week = 20 if course == LONG_MAX else 11
            weeks = [week for week in range(6, last_week + 1) if rng.random() < 0.9]
            rows += [
                _generate_log_row(rng, course, student, week, grade) for week in weeks
            ]
    conflicts = [row | {"s_all": 4, "s_all_avg": "0.5"} for row in rng.sample(rows, 60)]
    return (
        rows
        + conflicts
        + rng.sample(rows, 60)
        + [_generate_log_row(rng, 1, 3, 8, "4")] * 900
    )


def _generate_updates(rng: random.Random, logs: list[dict]) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(-50, 5000), 500):
        existing_row = rng.choice(logs)
        key = {column: existing_row[column] for column in schemas.LOG_KEY}
        row = _generate_log_row(rng, 1, 1, 30, rng.choice("2345"))
        changed_at = SEMESTER_START + timedelta(
            hours=rng.choice([-500_000, *range(0, 96, 8)])
        )
        delay = timedelta(seconds=rng.choice([-5, 0.25, 86_400, 86_400.000001, 3e6]))
        updates.append(
            {
                "update_id": update_id,
                "batch_id": rng.randint(1, 150),
                "changed_at": None if rng.random() < 0.15 else changed_at,
                "received_at": changed_at + delay,
                **(row if rng.random() < 0.1 else row | key),
            }
        )
    return updates + rng.sample(updates, 50) + updates[:1] * 200


def _generate_log_lines(rng: random.Random, logs: list[dict]) -> list[tuple]:
    def make_valid_line() -> str:
        line = csv_line(rng.choice(logs).values(), quote_all=rng.random() < 0.3)
        return line.replace("\n", " ").replace("\r", " ")

    files = [["\N{BYTE ORDER MARK}header"], [make_valid_line()]]
    files += [["", make_valid_line()], ['"', make_valid_line()]]
    files += [[make_valid_line() for _ in range(80)] for _ in range(3)]
    files += [
        ["header", make_valid_line(), invalid_line]
        for invalid_line in ("", " ", "header", "1,2", "," * 22)
    ]
    files.append(["header", "," * 14 + '"two\nlines"' + "," * 7])
    for field in EDGE_CASE_CSV_FIELDS:
        for positions in ({0}, {2}, {4}, {14, 20}):
            fields = (field if position in positions else "1" for position in range(22))
            files.append(["header", ",".join(fields), make_valid_line()])
    return _enumerate_lines(files)


def _generate_department_lines() -> list[tuple]:
    valid_lines = ["id,name", *map(csv_line, enumerate(DEPARTMENT_NAMES, start=1))]
    invalid_cases = (
        [" 03 ,again"],
        [",no id", ",no id"],
        ["x,y"],
        ["77,a,b"],
        ["78," + "я" * 256],
        [""],
    )
    return _enumerate_lines(
        [
            valid_lines[:3],
            valid_lines,
            *(valid_lines + lines for lines in invalid_cases),
        ]
    )


def _enumerate_lines(files: list[list[str]]) -> list[tuple]:
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, start=9)
        for line_no, line in enumerate(lines, start=1)
    ]
