"""JDBC sink for the event table.

Executors bulk-load a staging table in parallel. The database then merges it into the target table
in a single transaction, so the update is atomic.
"""

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventweir.operators.validation import MAX_EVENT_TYPE_LENGTH
from eventweir.schema import (
    EVENT_KEY,
    PURCHASE,
    STORED_EVENT_SCHEMA,
    STORED_FIELDS,
    VIEW,
)
from eventweir.sinks.folders import conform_to_schema
from eventweir.sinks.jdbc import Connection, connect
from eventweir.sinks.receipt import (
    WRITER_METRICS_SCHEMA,
    WriteResult,
    executor_time_millis,
)

SETTINGS_PREFIX = "spark.eventweir.database."

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
# PostgreSQL and Derby SQLSTATE codes for missing tables and duplicate keys.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42Y07", "42Y55")
_DUPLICATE_KEY_SQLSTATES = ("23505",)


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection details, target table, write parallelism and insert batch size.

    Each column in ``indexed`` gets its own index to support event lookups.
    """

    url: str
    table: str = "shop_events"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    writers: int = 4
    page_size: int = 1000
    indexed: tuple[str, ...] = ("event_timestamp", "event_type", "user_id")

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.table):
            raise ValueError(f"{self.table!r} is not a plain table name")

    @classmethod
    def from_session(cls, spark: SparkSession, default_url: str | None = None) -> Self:
        """Read ``spark.eventweir.database.{url,table,user,password,writers,pageSize}``."""

        def get_setting(name: str, default=None):
            return spark.conf.get(SETTINGS_PREFIX + name, None) or default

        url = get_setting("url", default_url)
        if not url:
            raise ValueError(f"set {SETTINGS_PREFIX}url to the database's JDBC address")
        return cls(
            url,
            get_setting("table", cls.table),
            get_setting("user"),
            get_setting("password"),
            int(get_setting("writers", cls.writers)),
            int(get_setting("pageSize", cls.page_size)),
        )


@dataclass(frozen=True)
class DatabaseTable:
    """An event table in PostgreSQL or Derby, with primary key ``event_id``.

    A ``strict`` table is intended for validated events: it only accepts UUIDs and known event
    types, and has a default ingestion timestamp. Upserts reuse the ``staging`` table if one is
    set; otherwise each upsert creates its own.
    """

    spark: SparkSession
    settings: DatabaseSettings
    strict: bool = False
    staging: str | None = None

    def create_if_absent(self, df: DataFrame | None = None) -> None:
        """Create the table, optionally loading ``df``. If it exists, only add missing indexes.

        The table is loaded under a staging name, so an interruption cannot leave it partly loaded.
        """
        table = self.settings.table
        base_name = table.rpartition(".")[2]
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self.connect() as conn:
            if not conn.execute(
                f"SELECT 1 FROM {table} WHERE 1 = 0", unless=_TABLE_NOT_FOUND_SQLSTATES
            ):
                with self._staged(conn, df, self.definition()) as (staging, _):
                    conn.execute(
                        rename_sql.format(staging, base_name), *self.check_statements()
                    )
            indexed = conn.indexed_columns(table)
            unindexed = [
                column for column in self.settings.indexed if column not in indexed
            ]
            conn.execute(
                *(
                    f"CREATE INDEX {base_name}_by_{c} ON {table} ({c})"
                    for c in unindexed
                )
            )

    def upsert(self, df: DataFrame, load_id: str | None = None) -> WriteResult:
        """Upsert ``df``, which has one row per event id, in a single transaction.

        The merge is idempotent, so ``load_id`` is not tracked. Other jobs may upsert the same ids
        concurrently.
        """
        with self.connect() as conn, self._load(conn, df) as (staging, result):
            start_time = time.monotonic()
            conn.execute(*self.merge_statements(staging))
            return replace(result, transaction_seconds=time.monotonic() - start_time)

    @contextmanager
    def for_stream(self) -> Iterator[Self]:
        """Yield this table configured for sequential upserts within a ``with`` block.

        The upserts share one staging table to avoid catalog churn in long-running streams. No
        connection is held open between them.
        """
        self.create_if_absent()
        staging = self._new_name()
        with self.connect() as conn:
            conn.execute(
                f"CREATE TABLE {staging} {self._like_target}",
                f"CREATE INDEX {staging.rpartition('.')[2]}_id ON {staging} (event_id)",
            )
        try:
            yield replace(self, staging=staging)
        finally:
            with self.connect() as conn:
                conn.execute(f"DROP TABLE {staging}")

    def read(self) -> DataFrame:
        """Read the table in parallel, with one key range and connection per configured writer."""
        n_partitions = self.settings.writers
        boundaries = [
            str(uuid.UUID(int=i * 2**128 // n_partitions))
            for i in range(1, n_partitions)
        ]
        lower_bounds = [
            "1 = 1",
            *(f"event_id >= '{boundary}'" for boundary in boundaries),
        ]
        upper_bounds = [
            *(f"event_id < '{boundary}'" for boundary in boundaries),
            "1 = 1",
        ]
        df = self.spark.read.jdbc(
            self.settings.url,
            self.settings.table,
            predicates=[
                f"{lower} AND {upper}"
                for lower, upper in zip(lower_bounds, upper_bounds)
            ],
            properties=self._properties() | {"fetchsize": str(self.settings.page_size)},
        )
        return conform_to_schema(
            df.toDF(*map(str.lower, df.columns)), STORED_EVENT_SCHEMA
        )

    def connect(self) -> AbstractContextManager[Connection]:
        """Return a context manager that opens a JDBC connection and closes it on exit."""
        return connect(self.spark, self.settings.url, self._properties())

    def definition(self) -> str:
        """Return the column definitions for ``CREATE TABLE``."""
        varchar = "VARCHAR(32672)" if self._is_derby else "VARCHAR"
        id_ddl = varchar
        type_ddl = varchar
        timestamp_ddl = "TIMESTAMP"
        if self.strict:
            id_ddl = "CHAR(36)" if self._is_derby else "UUID"
            type_ddl = f"VARCHAR({MAX_EVENT_TYPE_LENGTH})"
            timestamp_ddl = "TIMESTAMP DEFAULT CURRENT_TIMESTAMP"
        columns = [
            f"event_id {id_ddl} NOT NULL",
            "user_id BIGINT NOT NULL",
            "product_id BIGINT NOT NULL",
            f"event_type {type_ddl} NOT NULL",
            "price DECIMAL(10, 2)",
            "event_timestamp TIMESTAMP NOT NULL",
            f"ingestion_timestamp {timestamp_ddl}",
            *(["id_length INTEGER NOT NULL"] if self._is_derby else []),
        ]
        return f"({', '.join(columns)})"

    def check_statements(self) -> list[str]:
        """Return the statements that add check constraints to a new table if it is ``strict``."""
        checks = [f"event_type IN ('{VIEW}', '{PURCHASE}')"]
        if self._is_derby:
            checks.append("event_id LIKE '________-____-____-____-____________'")
        add_check_sql = f"ALTER TABLE {self.settings.table} ADD CHECK"
        return [f"{add_check_sql} ({check})" for check in checks if self.strict]

    def merge_statements(self, staging: str) -> list[str]:
        """Return SQL to merge ``staging`` in one transaction that is safe under concurrent merges."""
        target = self.settings.table
        columns = ", ".join(self._columns)
        key = ", ".join(self._key)
        # A stream's staging table has no primary key, and a retried task can insert duplicates.
        select_sql = "SELECT DISTINCT" if self.staging else "SELECT"
        insert_sql = (
            f"INSERT INTO {target} ({columns}) {select_sql} {columns} FROM {staging} s"
        )
        if self._is_derby:
            # Derby's MERGE does not work reliably with check constraints.
            join_condition = " AND ".join(f"t.{name} = s.{name}" for name in self._key)
            return [
                f"LOCK TABLE {target} IN EXCLUSIVE MODE",
                f"DELETE FROM {target} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {join_condition})",
                insert_sql,
            ]
        payload_columns = (name for name in self._columns if name not in self._key)
        updates = ", ".join(f"{name} = excluded.{name}" for name in payload_columns)
        # Lock rows in key order to prevent deadlocks between concurrent writers.
        return [
            f"{insert_sql} ORDER BY {key} ON CONFLICT ({key}) DO UPDATE SET {updates}"
        ]

    @property
    def _is_derby(self) -> bool:
        return self.settings.url.startswith("jdbc:derby:")

    @property
    def _key(self) -> tuple[str, ...]:
        # Derby ignores trailing spaces in string comparisons; the length distinguishes such ids.
        return (*EVENT_KEY, "id_length") if self._is_derby else EVENT_KEY

    @property
    def _columns(self) -> list[str]:
        return list(dict.fromkeys([*STORED_FIELDS, *self._key]))

    @property
    def _like_target(self) -> str:
        return f"AS SELECT {', '.join(self._columns)} FROM {self.settings.table} WITH NO DATA"

    def _new_name(self) -> str:
        return f"{self.settings.table}_load_{uuid.uuid4().hex[:12]}"

    def _load(
        self, conn: Connection, df: DataFrame
    ) -> AbstractContextManager[tuple[str, WriteResult]]:
        """Return a context manager for a new or truncated staging table loaded with ``df``."""
        if not self.staging:
            return self._staged(conn, df, self._like_target)
        conn.execute(f"TRUNCATE TABLE {self.staging}")
        return nullcontext((self.staging, self._bulk_load(df, self.staging)))

    @contextmanager
    def _staged(
        self, conn: Connection, df: DataFrame | None, definition: str
    ) -> Iterator[tuple[str, WriteResult]]:
        """Load ``df`` into a new, deduplicated staging table that is dropped on exit.

        The primary key is added after the load, which is much faster than enforcing it per row.
        """
        add_key_sql = f"ADD PRIMARY KEY ({', '.join(self._key)})"
        with self._new_table(conn, definition) as staging:
            result = WriteResult() if df is None else self._bulk_load(df, staging)
            if conn.execute(
                f"ALTER TABLE {staging} {add_key_sql}", unless=_DUPLICATE_KEY_SQLSTATES
            ):
                yield staging, result
                return
            # Each task commits independently, so a retried task can insert duplicates.
            with self._new_table(conn, definition) as deduplicated:
                conn.execute(
                    f"INSERT INTO {deduplicated} SELECT DISTINCT * FROM {staging}"
                )
                conn.execute(f"ALTER TABLE {deduplicated} {add_key_sql}")
                yield deduplicated, result

    @contextmanager
    def _new_table(self, conn: Connection, definition: str) -> Iterator[str]:
        name = self._new_name()
        conn.execute(f"CREATE TABLE {name} {definition}")
        try:
            yield name
        finally:
            conn.execute(f"DROP TABLE {name}", unless=_TABLE_NOT_FOUND_SQLSTATES)

    def _bulk_load(self, df: DataFrame, table: str) -> WriteResult:
        """Load ``df`` into ``table`` in parallel, timing each writer from first row to last."""
        df = conform_to_schema(df, STORED_EVENT_SCHEMA)
        if self._is_derby:
            df = df.withColumn("id_length", F.length("event_id"))
        partitioned_df = df.repartition(self.settings.writers, *EVENT_KEY)
        timed_df = partitioned_df.withColumns(
            {"_writer": F.spark_partition_id(), "_clock": executor_time_millis()}
        )
        metrics, observation = [], Observation()
        for writer_no in range(self.settings.writers):
            row_millis = F.when(F.col("_writer") == writer_no, F.col("_clock"))
            seconds = (F.max(row_millis) - F.min(row_millis)) / 1000
            metrics.append(
                F.struct(F.lit(writer_no), F.count(row_millis), seconds).alias(
                    str(writer_no)
                )
            )
        properties = self._properties() | {"batchsize": str(self.settings.page_size)}
        observed_df = timed_df.observe(observation, *metrics).select(*df.columns)
        observed_df.write.jdbc(self.settings.url, table, "append", properties)
        active_writers = [
            tuple(writer) for writer in observation.get.values() if writer[1]
        ]
        return WriteResult(
            writers=lambda: self.spark.createDataFrame(
                active_writers, WRITER_METRICS_SCHEMA
            )
        )

    def _properties(self) -> dict[str, str]:
        credentials = {"user": self.settings.user, "password": self.settings.password}
        # Send strings as untyped parameters so PostgreSQL also accepts them for a UUID key column.
        return {"stringtype": "unspecified"} | {
            key: value for key, value in credentials.items() if value
        }
