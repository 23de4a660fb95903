"""Storage paths, checkpoint locations and catalog names for an environment's tables."""

import re
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import SparkSession

from ticketlake.sources.storage import StoragePath
from ticketlake.sources.tables import Table

Layer = Literal["bronze", "silver", "gold"]
LAYERS: tuple[Layer, ...] = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lakehouse:
    """A single environment under a storage root. Environments share only the landing folder.

    Tables are named `<catalog>_<env>_<schema>.<table>` and stored at `<root>/tables/<env>/<schema>/<table>`.
    """

    spark: SparkSession
    root: str
    env: str = "dev"
    bronze_schema: str = "bronze"
    silver_schema: str = "silver"
    gold_schema: str = "gold"
    catalog: str = "requests"

    def __post_init__(self) -> None:
        for name in (
            self.env,
            self.bronze_schema,
            self.silver_schema,
            self.gold_schema,
            self.catalog,
        ):
            if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
                raise ValueError(
                    f"{name!r} is not a name of lower-case letters, digits and underscores"
                )

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def schema(self, layer: Layer) -> str:
        """Return the configured schema name for a layer."""
        return {
            "bronze": self.bronze_schema,
            "silver": self.silver_schema,
            "gold": self.gold_schema,
        }[layer]

    def database(self, layer: Layer) -> str:
        """Return the catalog database name for a layer."""
        return f"{self.catalog}_{self.env}_{self.schema(layer)}"

    def folder(self, layer: Layer) -> str:
        """Return the base path for a layer's tables."""
        return f"{self.root}/tables/{self.env}/{self.schema(layer)}"

    def checkpoint(self, layer: Layer, table_name: str) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.root}/checkpoints/{self.env}/{self.schema(layer)}/{table_name}"

    def table(self, layer: Layer, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(
            self.spark, f"{self.database(layer)}.{name}", f"{self.folder(layer)}/{name}"
        )

    def tables(self, layer: Layer) -> list[Table]:
        """List a layer's tables in storage, whether or not they are registered in the catalog."""
        candidates = (
            self.table(layer, name)
            for name in StoragePath(self.spark, self.folder(layer)).names()
        )
        return [table for table in candidates if table.exists]

    def bronze(self) -> Table:
        """Return the bronze table of all raw updates."""
        return self.table("bronze", "raw_requests")

    def silver(self) -> Table:
        """Return the silver SCD table of request versions."""
        return self.table("silver", "requests_scd")
