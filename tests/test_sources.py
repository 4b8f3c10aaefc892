"""Test reading files into lines and parsing lines into records. Malformed lines are synthetic."""

from decimal import Decimal

import pytest

from eventweir.sinks.folders import AppendFolder
from eventweir.sources.csv_records import HEADER, parse_csv
from eventweir.sources.json_records import explode_json_fields, parse_json
from eventweir.sources.landing import LandingZone
from eventweir.sources.lines import read_lines
from eventweir.sources.logs import parse_log
from eventweir.sources.replay import LINES_PER_PART, write_text_files
from eventweir.sources.tables import FILE_LINE_SCHEMA
from eventweir.streaming.lifecycle import Checkpoint, append_to, start_stream, supervise
from tests.helpers import START, at, create_df, write_landing_text, rows_of, settings


def create_lines_df(spark, *lines: str):
    return create_df(
        spark,
        [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
        FILE_LINE_SCHEMA,
    )


def collect_in_line_order(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in rows_of(df, "line_no", *columns)]


def test_malformed_csv_field_becomes_null_without_affecting_other_fields(spark):
    cases = {
        "a,1,2,purchase,12.345,2025-03-03": ("a", 1, Decimal("12.35"), START, None),
        "a,guest,2,view,,2025-03-03": ("a", None, None, START, "bad_user_id"),
        "a,1,2.0,view,,2025-03-03": ("a", 1, None, START, "bad_product_id"),
        'a,1,2,view,"1,5",2025-03-03': ("a", 1, None, START, "bad_price"),
        "a,1,2,view,,yesterday": ("a", 1, None, None, "bad_timestamp"),
        "a,1,2,purchase,123456789012.5,2025-03-03": ("a", 1, None, START, None),
        "a,1": ("a", 1, None, None, "too_few_cells"),
        "a,1,2,view,,2025-03-03,": ("a", 1, None, START, "too_many_cells"),
        '"a,""b""","1",2,view,"",2025-03-03': ('a,"b"', 1, None, START, None),
        " a , 1 ,2,view,,2025-03-03": (" a ", None, None, START, "bad_user_id"),
        ",,,,,": (None, None, None, None, None),
        HEADER: ("event_id", None, None, None, "bad_user_id"),
    }
    parsed_df = parse_csv(
        create_lines_df(spark, "whatever line 1 holds", "", *cases, "   ")
    )
    actual = collect_in_line_order(
        parsed_df, "event_id", "user_id", "price", "event_timestamp", "problem"
    )
    assert actual == list(cases.values())


def test_json_fields_are_matched_by_name_and_type_checked(spark):
    malformed_row = (None, None, None, True)
    cases = {
        '{"price": 25e-1, "user_id": 7, "event_id": "a\\"b"}': (
            'a"b',
            7,
            Decimal("2.50"),
            False,
        ),
        '{"user_id": "7", "price": "2.5", "Event_Id": "a"}': (None, None, None, False),
        '{"user_id": 7.0, "context": {"price": 1}}': (None, None, None, False),
        '{"user_id": 1, "user_id": 2}': (None, 2, None, False),
        '{"user_id": 3, "note": "' + '\\"x' * 200_000 + '"}': (None, 3, None, False),
        '{"user_id": 1': malformed_row,
        '{"user_id": 1} {"user_id": 2}': malformed_row,
        '{"user_id": 1},{"closing": true}': malformed_row,
        '[{"user_id": 1}]': malformed_row,
        "{'user_id': 1}": malformed_row,
        "null": malformed_row,
    }
    parsed_df = parse_json(create_lines_df(spark, *cases, " "))
    assert collect_in_line_order(
        parsed_df, "event_id", "user_id", "price", "broken"
    ) == list(cases.values())


def test_quoted_json_value_is_always_typed_as_string(spark):
    line = (
        '{"a": "7", "b": "{}", "c": 7, "c": [1], "d": null, "e": false, "": {"x": 1}}'
    )
    field_types = dict(
        rows_of(
            explode_json_fields(create_lines_df(spark, line)),
            "member_name",
            "json_kind",
        )
    )
    assert field_types == {
        "": "object",
        "a": "string",
        "b": "string",
        "c": "array",
        "d": "null",
        "e": "boolean",
    }


def test_log_entry_requires_valid_timestamp_and_level(spark):
    cases = {
        "2025-03-03 00:00:01,500 - INFO -  a - b ": (at(0.025), "INFO", " a - b "),
        "2025-03-03 00:00:00,000 | ERROR | some_name | ": (START, "ERROR", ""),
        "2025-02-30 00:00:00,000 - INFO - a": (None, None, None),
        "2025-03-03 00:00:00,000 - info - a": (None, None, None),
        "  at some_function": (None, None, None),
    }
    parsed_df = parse_log(create_lines_df(spark, *cases))
    assert collect_in_line_order(
        parsed_df, "logged_at", "log_level", "message"
    ) == list(cases.values())


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["é" * (i % 7) for i in range(3000)]
    write_landing_text(tmp_path, 1, *lines, header=None)
    write_landing_text(tmp_path / "more", 2, "a\r", "b\r", header=None)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual = rows_of(
            read_lines(spark, str(tmp_path)), "file_name", "line_no", "line"
        )
    assert actual == [
        *(("events_1.txt", line_no, line) for line_no, line in enumerate(lines, 1)),
        ("more/events_2.txt", 1, "a"),
        ("more/events_2.txt", 2, "b"),
    ]


def test_archived_lines_round_trip_through_text_files(spark, tmp_path):
    long_file = [
        (7, line_no, f"line {line_no}") for line_no in range(1, 2 * LINES_PER_PART + 10)
    ]
    file_with_gaps = [(-3, 1, "header"), (-3, 4, " é "), (-3, 2**31 - 1, "far out")]
    write_text_files(
        create_df(spark, long_file + file_with_gaps, FILE_LINE_SCHEMA),
        f"{tmp_path}/landing",
    )

    assert (
        max(path.read_text().count("\n") for path in tmp_path.rglob("part-*"))
        == LINES_PER_PART
    )
    lines_df = read_lines(spark, f"{tmp_path}/landing").filter("line != ''")
    assert rows_of(lines_df, "file_id", "line_no", "line") == file_with_gaps + long_file


def test_stream_skips_only_first_line_regardless_of_content(spark, tmp_path):
    first_lines = ["", "  ", "\t", "\r", "\ufeff", "a record,1,2", HEADER]
    for file_no, line in enumerate(first_lines):
        write_landing_text(
            tmp_path / "landing",
            file_no,
            line,
            f"{file_no} kept",
            "",
            f"{file_no} too",
            header=None,
        )

    stream = LandingZone(f"{tmp_path}/landing").watch(spark)
    output = AppendFolder(spark, f"{tmp_path}/output", stream.schema)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        supervise(
            start_stream(
                stream, append_to(output), Checkpoint(f"{tmp_path}/checkpoint")
            )
        )
    assert rows_of(output.read(), "event_id", "place") == [
        row
        for n in range(len(first_lines))
        for row in [(f"{n} kept", 1), (f"{n} too", 3)]
    ]


def test_unknown_file_format_raises_value_error():
    with pytest.raises(ValueError, match="unknown format"):
        LandingZone("anywhere", "xml")
