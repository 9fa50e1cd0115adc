"""Test CSV validation against a character-by-character reference parser. All data is synthetic."""

import random
from itertools import product

from coursepulse.operators.records import validate_records
from coursepulse.quality.constraints import find_key_violations
from coursepulse.schemas import DEPARTMENT_SCHEMA, RAW_LOG_SCHEMA
from tests.building import csv_line, make_df, log
from tests.comparing import collect_sorted_rows


def parse_csv_fields(line):
    """Return the fields of a CSV line, or None if it has invalid quoting or a line break."""
    fields, field, state = [], None, "start"
    for char in line + ",":
        if char in "\r\n":
            return None
        if state == "quoted":
            field, state = (
                (field, "closed") if char == '"' else (field + char, "quoted")
            )
        elif char == ",":
            fields.append(field)
            field, state = None, "start"
        elif char == '"' and state != "bare":
            field = "" if state == "start" else field + char
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            field, state = (field or "") + char, "bare"
    return fields if state == "start" else None


def parse_department_reference(line):
    """Return a department record's (id, name), or the rejection reason if it is invalid."""
    fields = parse_csv_fields(line)
    if fields is None:
        return "quoting"
    if len(fields) != 2:
        return "field_count"
    id_, name = fields
    if id_ is not None:
        digits = id_.strip(" ")
        digits = digits[1:] if digits.startswith(("+", "-")) else digits
        if not (digits.isascii() and digits.isdigit() and -(2**63) <= int(id_) < 2**63):
            return "bad_integer"
    return "too_long" if len(name or "") > 255 else (id_ and int(id_), name)


def collect_checked_records(spark, lines, schema=DEPARTMENT_SCHEMA):
    lines_df = make_df(spark, enumerate(lines), "number long, line string")
    return sorted(validate_records(lines_df, schema).collect())


def assert_matches_reference_parser(spark, lines):
    for line, row in zip(lines, collect_checked_records(spark, lines), strict=True):
        assert (row.reason or (row.id, row.name)) == parse_department_reference(
            line
        ), line
        assert row.line == (line if row.reason else None)


def test_all_short_lines_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('1," \\', repeat=length)
    ]
    assert_matches_reference_parser(spark, lines)


def test_special_characters_match_reference_parser(spark):
    rng = random.Random(1)
    alphabet = [
        *'",,17+- \t\r\n#я',
        *map(chr, (0, 0x85, 0xA0, 0x2028, 0xFEFF, 0xFFFF, 0x1F600)),
    ]

    def random_string():
        return "".join(rng.choices(alphabet, k=rng.randint(0, 3)))

    rows = [[rng.choice([7, random_string()]), random_string()] for _ in range(5000)]
    assert_matches_reference_parser(
        spark, [csv_line(row, rng.random() < 0.5) for row in rows]
    )


def test_integer_range_and_string_length_boundaries(spark):
    ids = [
        2**63 - 1,
        2**63,
        -(2**63),
        -(2**63) - 1,
        "0" * 30 + "5",
        "5.0",
        "5e0",
        "5L",
        "５",
    ]
    names = [
        "я" * 255,
        "я" * 256,
        "\U0001f600" * 255,
        '"' * 255,
        "a" + " " * 255,
        '","' * 50_000,
    ]
    lines = [csv_line([id_, "a"]) for id_ in ids] + [
        csv_line([1, name]) for name in names
    ]
    assert_matches_reference_parser(spark, lines)


def test_reports_first_invalid_column_and_accepts_non_numeric_averages(spark):
    rows = [
        log(2**31, num_week=2**31, name_vatt="x" * 256),
        log(s_all_avg="1" * 256, kurs="x"),
        log(num_week=-(2**31), s_all_avg="junk"),
    ]
    validated_rows = collect_checked_records(
        spark, [csv_line(row.values()) for row in rows], RAW_LOG_SCHEMA
    )
    assert [(row.reason, row.column_name) for row in validated_rows] == [
        ("bad_integer", "num_week"),
        ("too_long", "s_all_avg"),
        (None, None),
    ]


def test_key_violations_report_null_and_duplicate_keys_within_scope(spark):
    df = make_df(spark, [(1, 5), (1, 5), (2, 5), (2, None), (2, 6)], "file int, id int")
    assert collect_sorted_rows(find_key_violations(df, ["id"], ["file"])) == [
        (1, 5, 2),
        (2, None, 1),
    ]
