"""Tests for batch load output and idempotent reruns. Bad records are synthetic."""

from datetime import timedelta

import pytest

from eventweir.loads import rejects, rollup
from eventweir.loads.archive import Archive
from eventweir.loads.backfill import backfill
from eventweir.schema import STORED_EVENT_SCHEMA
from eventweir.sinks.events import event_table, quarantine_folder
from eventweir.sources.lines import LINE_ORIGIN_SCHEMA
from eventweir.sources.tables import FILE_LINE_SCHEMA, SCHEMAS, read_table
from tests.helpers import (
    START,
    at,
    csv_line,
    event,
    read_all_files,
    create_df,
    write_landing_text,
    rows_of,
    uid,
)


def test_backfill_stores_first_valid_record_and_is_idempotent(spark, tmp_path):
    write_landing_text(
        tmp_path / "in", 1, csv_line(1, user_id=""), "", csv_line(1, user_id=2)
    )
    write_landing_text(
        tmp_path / "in", 2, csv_line(1, user_id=3), csv_line(1, user_id="")
    )
    for _ in range(2):
        outcomes_df = backfill(
            spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/bad"
        )

    assert rows_of(outcomes_df, "file_name", "line_no", "fate") == [
        ("events_1.txt", 2, "rejected"),
        ("events_1.txt", 4, "stored"),
        ("events_2.txt", 2, "duplicate"),
        ("events_2.txt", 3, "rejected"),
    ]
    stored_df = (
        event_table(spark, f"{tmp_path}/table")
        .read()
        .dropna(subset="ingestion_timestamp")
    )
    assert rows_of(stored_df, "event_id", "user_id") == [(uid(1), 2)]
    rejected_df = quarantine_folder(spark, f"{tmp_path}/bad", LINE_ORIGIN_SCHEMA).read()
    assert rows_of(rejected_df, "file_name", "line_no") == [
        ("events_1.txt", 2),
        ("events_2.txt", 3),
    ]


def test_second_quarantine_replay_adds_no_rows(spark, tmp_path):
    table = event_table(spark, f"{tmp_path}/table")
    table.create_if_absent(
        create_df(spark, [event(1, ingestion_timestamp=START)], STORED_EVENT_SCHEMA)
    )
    invalid_line = csv_line(3, user_id='"1,5"')
    lines = [csv_line(1, user_id=7), csv_line(2), csv_line(2, user_id=8), invalid_line]
    lines_df = create_df(
        spark,
        [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
        FILE_LINE_SCHEMA,
    )

    def run_replay() -> list[str]:
        replayed_df = rejects.replay_quarantined(lines_df, table, f"{tmp_path}/bad")
        return [outcome for _, outcome in rows_of(replayed_df, "line_no", "outcome")]

    assert run_replay() == ["updated", "superseded", "inserted", "rejected"]
    assert run_replay() == ["updated", "superseded", "updated", "rejected"]
    stored_rows = rows_of(table.read(), "event_id", "user_id", "ingestion_timestamp")
    assert [row[:2] for row in stored_rows] == [(uid(1), 7), (uid(2), 8)]
    assert all(row[2] > START for row in stored_rows)
    rejected_df = quarantine_folder(spark, f"{tmp_path}/bad", FILE_LINE_SCHEMA).read()
    assert rows_of(rejected_df, "line") == [(invalid_line,)]


def test_rollup_refresh_applies_correction_once_and_drops_empty_group(spark, tmp_path):
    stored_df = create_df(
        spark, [event(1, product_id=5), event(2)], STORED_EVENT_SCHEMA
    )
    corrected_event = event(
        1, stage_id=1, batch_id=1, product_id=6, event_timestamp=at(24 * 60)
    )
    rollup_table = rollup.create_rollup(spark, str(tmp_path), stored_df)
    staged_df = create_df(spark, [corrected_event], SCHEMAS["staged_events"])
    for _ in range(2):
        rollup.refresh_rollup(rollup_table, stored_df, staged_df, "correction")
    assert rows_of(rollup_table.read(), "product_id", "event_date", "n_events") == [
        (1, START.date(), 1),
        (6, START.date() + timedelta(days=1), 1),
    ]


def test_archive_evolves_schema_without_rewrite_and_rejects_type_change(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    archive.append(create_df(spark, [(1, "x")], "id long, note string"), "old")
    files_before = read_all_files(tmp_path)

    for _ in range(2):
        archive.append(create_df(spark, [(3, 2)], "quantity int, id long"), "new")
    with pytest.raises(TypeError, match="column id is bigint"):
        archive.append(create_df(spark, [("3",)], "id string"), "wrong")
    assert rows_of(Archive(spark, str(tmp_path)).read()) == [
        (1, "x", None),
        (2, None, 3),
    ]
    assert files_before.items() <= read_all_files(tmp_path).items()
