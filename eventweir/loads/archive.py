"""An event archive whose schema evolves as producers add fields."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir import filesystem
from eventweir.schema import build_schema
from eventweir.sinks.folders import AppendFolder


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new fields from ``incoming`` to ``existing``. Raise ``TypeError`` on a type change."""
    types = {field.name: field.dataType for field in existing}
    for field in incoming:
        if types.setdefault(field.name, field.dataType) != field.dataType:
            old_type = types[field.name].simpleString()
            new_type = field.dataType.simpleString()
            raise TypeError(
                f"column {field.name} is {old_type} in the archive but arrives as {new_type}"
            )
    return build_schema(**types)


@dataclass(frozen=True)
class Archive:
    """Append-only Parquet at ``path``, with each version of its schema in ``_schemas``.

    Existing files are never rewritten. Reading them with the latest schema yields null for added
    columns. Storing the schema separately avoids merging Parquet footers to infer it.
    """

    spark: SparkSession
    path: str

    def schema(self) -> StructType:
        """Return the latest schema: all columns ever loaded, in order of first appearance."""
        versions = filesystem.list_visible_names(self.spark, self._schemas)
        if not versions:
            return StructType()
        schema_json = filesystem.read_text(
            self.spark, f"{self._schemas}/{versions[-1]}"
        )
        return StructType.fromJson(json.loads(schema_json))

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df``, which may have new or missing columns. Idempotent per ``load_id``."""
        current_schema = self.schema()
        schema = merge_schemas(current_schema, df.schema)
        if schema != current_schema:
            self._record(schema)
        missing_columns = {
            name: F.lit(None) for name in schema.names if name not in df.columns
        }
        AppendFolder(self.spark, self.path, schema).append(
            df.withColumns(missing_columns), load_id
        )

    def read(self) -> DataFrame:
        """Read all loads using the latest schema."""
        return AppendFolder(self.spark, self.path, self.schema()).read()

    @property
    def _schemas(self) -> str:
        return f"{self.path}/_schemas"

    def _record(self, schema: StructType) -> None:
        version = len(filesystem.list_visible_names(self.spark, self._schemas)) + 1
        with filesystem.staging_folder(self.spark, self._schemas) as staging_path:
            filesystem.write_text(self.spark, staging_path, schema.json())
            filesystem.publish(
                self.spark, staging_path, f"{self._schemas}/{version:06d}.json"
            )
