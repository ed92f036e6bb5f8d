"""The schema registry: which schema ids exist, under which subject, with which layout.

Subjects are ``<topic>-key`` and ``<topic>-value``.  The registry is a small
settings table; it is read once per job on the driver (with a size check),
the way a topic consumer fetches the schemas it meets, and turned into
Column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from event_tally.functions.records import Layout, layout_from_schema
from event_tally.sources.tables import read_table

# Most registry rows a job reads onto the driver.
MAX_SCHEMAS = 10_000


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    layout: Layout | None


class Registry:
    """Registered schemas by id."""

    def __init__(self, schemas: list[RegisteredSchema]):
        self.by_id = {s.schema_id: s for s in schemas}

    @classmethod
    def from_table(cls, registry: DataFrame) -> "Registry":
        rows = registry.select("schema_id", "subject", "version", "schema_text").limit(MAX_SCHEMAS + 1).collect()
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(f"schema registry has more than {MAX_SCHEMAS} schemas")
        return cls([
            RegisteredSchema(int(r["schema_id"]), r["subject"], int(r["version"]), layout_from_schema(r["schema_text"]))
            for r in rows
        ])

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Registry":
        return cls.from_table(read_table(spark, tables_dir, "schema_registry"))

    def ids_for(self, subject: str) -> list[int]:
        """Ids registered under ``subject``, in id order."""
        return sorted(i for i, s in self.by_id.items() if s.subject == subject)
