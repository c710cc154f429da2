"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from loanlens.sources.versions import Version, VersionedFolder

VERSION_COLUMN = "table_version"
_DELETED_COLUMN = "is_deleted"


class KeyedTable:
    """A table with one row per key, stored as a base layer plus delta layers of changed rows.

    An upsert writes only the changed rows, so its cost scales with the change, not the table size.
    Once there are more than ``max_layers`` layers, they are compacted into a new base. The
    ``table_version`` column holds the version that last wrote each row.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, max_layers: int = 16):
        self.versions = VersionedFolder(spark, root)
        self._key = key
        self._max_layers = max_layers

    def upsert(self, df: DataFrame, delete_if: Column | None = None, **notes) -> None:
        """Upsert ``df`` (one row per key) as a new version; delete rows matching ``delete_if``."""
        with self.versions.publishing(overwrite=True) as draft:
            draft.notes.update(notes)
            self.write_changes(df, draft, delete_if)

    def write_changes(
        self, df: DataFrame, draft: Version, delete_if: Column | None = None
    ) -> None:
        """Stage an upsert in ``draft``. The caller is responsible for publishing it."""
        current = self.versions.current()
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        changes_df = df.withColumns(
            {VERSION_COLUMN: lit(draft.number), _DELETED_COLUMN: is_deleted}
        )
        changes_df.write.parquet(f"{draft.path}/changes")
        layers = [
            *(current.notes["layers"] if current else []),
            f"{draft.name}/changes",
        ]
        schema = changes_df.schema.jsonValue()
        if len(layers) > self._max_layers:
            self._resolve(layers, schema).write.parquet(f"{draft.path}/base")
            layers = [f"{draft.name}/base"]
        draft.notes.update(layers=layers, schema=schema)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        metadata = self.versions.require().notes
        return self._resolve(metadata["layers"], metadata["schema"]).drop(
            _DELETED_COLUMN
        )

    def changes_after(self, version_number: int) -> DataFrame:
        """Return every row written after ``version_number``, including superseded rows."""
        layers = [
            f"{version.name}/changes"
            for version in self.versions.history(after=version_number)
        ]
        return self._scan(layers, self.versions.require().notes["schema"])

    def _scan(self, layers: Sequence[str], schema: dict) -> DataFrame:
        reader = self.versions.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*[f"{self.versions.root}/{layer}" for layer in layers])

    def _resolve(self, layers: Sequence[str], schema: dict) -> DataFrame:
        df = self._scan(layers[:1], schema)
        if len(layers) > 1:
            changes_df = self._scan(layers[1:], schema)
            latest_first = Window.partitionBy(self._key).orderBy(desc(VERSION_COLUMN))
            ranked_df = changes_df.withColumn("_age", row_number().over(latest_first))
            unchanged_df = df.join(changes_df, self._key, "left_anti").select(
                df.columns
            )
            df = unchanged_df.unionByName(ranked_df.where("_age = 1").drop("_age"))
        return df.where(~col(_DELETED_COLUMN))
