"""Tests for the relational event table's SQL statements and connection settings."""

from dataclasses import replace

import pytest

from eventweir.schema import STORED_EVENT_SCHEMA
from eventweir.sinks.database import SETTINGS_PREFIX, DatabaseSettings, DatabaseTable
from tests.helpers import csv_line, event, create_df, settings


@pytest.fixture
def events(spark):
    return lambda *rows: create_df(spark, list(rows), STORED_EVENT_SCHEMA)


def test_generates_postgresql_statements(spark):
    # The JDBC URL is a placeholder; no connection is opened.
    table = DatabaseTable(
        spark, DatabaseSettings("jdbc:postgresql://db.invalid/shop"), strict=True
    )
    assert table.definition() == (
        "(event_id UUID NOT NULL, user_id BIGINT NOT NULL, product_id BIGINT NOT NULL, "
        "event_type VARCHAR(20) NOT NULL, "
        "price DECIMAL(10, 2), event_timestamp TIMESTAMP NOT NULL, "
        "ingestion_timestamp TIMESTAMP DEFAULT CURRENT_TIMESTAMP)"
    )
    assert table.check_statements() == [
        "ALTER TABLE shop_events ADD CHECK (event_type IN ('view', 'purchase'))"
    ]
    columns = ", ".join(STORED_EVENT_SCHEMA.names)
    updates = ", ".join(
        f"{name} = excluded.{name}" for name in STORED_EVENT_SCHEMA.names[1:]
    )
    assert table.merge_statements("staged") == [
        f"INSERT INTO shop_events ({columns}) SELECT {columns} FROM staged s ORDER BY event_id "
        f"ON CONFLICT (event_id) DO UPDATE SET {updates}"
    ]


def test_settings_load_from_session_and_hide_password_in_repr(spark):
    # The JDBC URL and credentials are placeholders.
    config = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "password": "made-up",
        "writers": "9",
    }
    with settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in config.items()}
    ):
        db_settings = DatabaseSettings.from_session(spark)
    assert db_settings == DatabaseSettings(config["url"], password="made-up", writers=9)
    assert "made-up" not in repr(db_settings)


def test_settings_require_jdbc_url_and_valid_table_name(spark):
    with pytest.raises(ValueError, match="JDBC address"):
        DatabaseSettings.from_session(spark)
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseSettings("jdbc:derby:memory:any", table="events; --")
