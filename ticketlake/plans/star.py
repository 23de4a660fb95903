"""Star schema for reporting tools: a fact table of request versions and dimensions with stable surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.scd2 import END, IS_CURRENT, START
from ticketlake.session import map_in_parallel
from ticketlake.sources.tables import Table

# Natural key columns of each dimension. Values are matched exactly as stored, including nulls.
DIMENSIONS = {
    "owner": ("owner_name", "owner_email"),
    "requester": ("requested_by_name",),
    "department": ("department",),
    "location": ("location",),
}
FACT_COLUMNS = (
    "request_id",
    "_cleaned_at",
    "order_type",
    "current_status",
    START,
    END,
    IS_CURRENT,
)

_FACT_TABLE = ("gold", "fact_request_versions")


def publish_star_schema(lake: Lakehouse) -> None:
    """Append new dimension members from silver, then overwrite the fact table.

    Dimensions are append-only, so previously loaded facts stay valid even if the job fails between table writes.
    """
    versions_df = lake.silver().read()
    dimension_dfs = map_in_parallel(
        lake.spark,
        lambda name: _add_dimension_members(lake, name, versions_df),
        DIMENSIONS,
    )
    fact_df = versions_df
    for dimension_df, columns in zip(dimension_dfs, DIMENSIONS.values()):
        fact_df = null_safe_join(fact_df, dimension_df, columns)
    lake.table(*_FACT_TABLE).overwrite(
        fact_df.select(*FACT_COLUMNS, *(f"{name}_key" for name in DIMENSIONS))
    )


def read_star_schema(lake: Lakehouse) -> DataFrame:
    """Return the fact table joined to its dimensions, with each surrogate key followed by its attributes."""
    fact_df = lake.table(*_FACT_TABLE).read()
    output_columns = list(FACT_COLUMNS)
    for name, columns in DIMENSIONS.items():
        fact_df = null_safe_join(
            fact_df, _dimension_table(lake, name).read(), [f"{name}_key"]
        )
        output_columns += [f"{name}_key", *columns]
    return fact_df.select(*output_columns)


def _dimension_table(lake: Lakehouse, name: str) -> Table:
    return lake.table("gold", f"dim_{name}")


def _add_dimension_members(
    lake: Lakehouse, name: str, versions_df: DataFrame
) -> DataFrame:
    """Append new members and return the full dimension. Each task assigns surrogate keys above the existing maximum."""
    table = _dimension_table(lake, name)
    key_column = f"{name}_key"
    members_df = versions_df.select(*DIMENSIONS[name]).distinct()
    max_key = 0
    if table.exists:
        members_df = null_safe_join(
            members_df, table.read(), members_df.columns, "left_anti"
        )
        max_key = table.read().agg(F.max(key_column)).first()[0] or 0
    if not (table.exists and members_df.isEmpty()):
        table.append(
            members_df.select(
                (max_key + 1 + F.monotonically_increasing_id()).alias(key_column), "*"
            )
        )
    return table.read()
