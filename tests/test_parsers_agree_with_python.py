"""Fuzz the record parsers against Python's standard library using randomly corrupted synthetic lines."""

import csv
import json
import random
from decimal import ROUND_HALF_UP, Decimal

from eventweir.sources.csv_records import parse_csv
from eventweir.sources.json_records import explode_json_fields, parse_json
from eventweir.sources.tables import FILE_LINE_SCHEMA
from tests.helpers import create_df, rows_of

VALID_JSON_OBJECTS = [
    r'{"event_type":"a\"\\b\u00e9","user_id":12,"price":1.255,"context":{"channel":"~w"}}',
    r'{ "user_id" : -7, "x": [1, {"y": "}"}], "user_id": "3", "price": 2e1, "z": null }',
    r'{"context": "{\"channel\": \"w\"}", "price": true, "user_id": 2147483647, "": {}}',
]
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def generate_corrupted_json(count: int) -> list[str]:
    rng, lines = random.Random(0), []
    for _ in range(count):
        line = rng.choice(VALID_JSON_OBJECTS)
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", *'"\\{}[],: 0-.eé$'])
            line = line[:position] + inserted + line[position + rng.choice([0, 1]) :]
        lines.append(line)
    return lines


def python_object(line: str) -> dict | None:
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_typed_field(record, name: str, *allowed_types: type):
    value = record.get(name) if isinstance(record, dict) else None
    return value if type(value) in allowed_types else None


def create_lines_df(spark, lines: list[str]):
    return create_df(
        spark,
        [(1, line_no, line) for line_no, line in enumerate(lines)],
        FILE_LINE_SCHEMA,
    )


def test_parse_json_matches_stdlib(spark):
    lines = generate_corrupted_json(20_000)
    expected = []
    for line_no, record in enumerate(map(python_object, lines)):
        user_id = get_typed_field(record, "user_id", int)
        price = get_typed_field(record, "price", int, float)
        if user_id is not None and not -(2**31) <= user_id < 2**31:
            user_id = None
        if price is not None:
            in_range = abs(price) < 99_999_999.995
            price = (
                Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if in_range
                else None
            )
        channel = get_typed_field(
            get_typed_field(record, "context", dict), "channel", str
        )
        event_type = get_typed_field(record, "event_type", str)
        expected.append((line_no, record is None, user_id, price, event_type, channel))
    columns = "line_no", "broken", "user_id", "price", "event_type", "channel"
    assert rows_of(parse_json(create_lines_df(spark, lines)), *columns) == expected


def test_explode_json_fields_matches_stdlib(spark):
    lines = generate_corrupted_json(20_000)
    expected = sorted(
        (line_no, name, JSON_TYPE_NAMES.get(type(value), "number"))
        for line_no, line in enumerate(lines)
        for name, value in (python_object(line) or {}).items()
    )
    fields_df = explode_json_fields(create_lines_df(spark, lines))
    assert rows_of(fields_df, "line_no", "member_name", "json_kind") == expected


def test_parse_csv_matches_stdlib(spark):
    rng = random.Random(0)
    fields = [
        "",
        " ",
        "a",
        " é ",
        "a\u2028",
        '""',
        '" "',
        '","',
        '",a,"',
        '"a""b"',
        '""""',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randrange(2, 9))) for _ in range(5000)]
    expected = [
        (line_no, len(row), row[0] or None, row[3] or None if len(row) > 3 else None)
        for line_no, row in enumerate(csv.reader(lines))
    ]
    parsed_df = parse_csv(create_lines_df(spark, lines), header=False)
    assert (
        rows_of(parsed_df, "line_no", "n_cells", "event_id", "event_type") == expected
    )
