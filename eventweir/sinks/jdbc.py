"""Execute SQL statements over JDBC from the Spark driver's JVM."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Connection:
    """A JDBC connection wrapper that never leaves a transaction open between calls."""

    def __init__(self, jdbc_conn: JavaObject) -> None:
        self._link = jdbc_conn
        jdbc_conn.setAutoCommit(False)

    def execute(self, *statements: str, unless: Collection[str] = ()) -> bool:
        """Run ``statements`` in one transaction. Return False if it fails with a SQLSTATE in ``unless``."""
        try:
            with self._transaction(), closing(
                self._link.createStatement()
            ) as jdbc_statement:
                for sql in statements:
                    jdbc_statement.execute(sql)
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in unless:
                return False
            raise
        return True

    def indexed_columns(self, table: str) -> set[str]:
        """Return the lowercase name of the leading column of each index on ``table``."""
        metadata = self._link.getMetaData()
        columns = set()
        identifier = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        )
        schema, _, name = identifier.rpartition(".")
        with self._transaction():
            index_info = metadata.getIndexInfo(
                None, schema or self._link.getSchema(), name, False, True
            )
            with closing(index_info):
                while index_info.next():
                    if index_info.getInt("ORDINAL_POSITION") == 1:
                        columns.add(index_info.getString("COLUMN_NAME").lower())
        return columns

    @contextmanager
    def _transaction(self) -> Iterator[None]:
        try:
            yield
            self._link.commit()
        finally:
            # Rollback fails on a broken connection, which must not mask the original error.
            with suppress(Py4JJavaError):
                self._link.rollback()


@contextmanager
def connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[Connection]:
    """Open a JDBC connection to ``url`` and close it when the ``with`` block exits."""
    java = spark._jvm.java
    java_properties = java.util.Properties()
    for key, value in properties.items():
        java_properties.setProperty(key, value)
    with closing(
        java.sql.DriverManager.getConnection(url, java_properties)
    ) as jdbc_conn:
        yield Connection(jdbc_conn)
