"""End-to-end medallion pipeline: setup, bronze, silver and gold, in that order."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Row

from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.scd2 import Scd2Config
from ticketlake.plans.bronze import run_bronze
from ticketlake.plans.gold import run_gold
from ticketlake.plans.setup import set_up
from ticketlake.plans.silver import STATUS_HISTORY, SilverReport, run_silver


@dataclass(frozen=True)
class RunReport:
    """Metrics from each stage of a pipeline run."""

    bronze: Row
    silver: SilverReport
    gold_input_rows: int

    def row_counts(self) -> dict[str, int]:
        """Return the row count at each step from bronze to gold. An incremental run cleans only new rows."""
        return {
            "bronze_rows": self.bronze.total_records,
            "null_last_updated_at": self.bronze.null_last_updated_at,
            "cleaned_rows": self.silver.stages.cleaned_rows,
            "latest_rows": self.silver.stages.latest_rows,
            "silver_rows": self.silver.total_records,
            "current_rows": self.silver.current_records,
            "history_rows": self.silver.history_records,
            "gold_input_rows": self.gold_input_rows,
        }


def run_medallion(
    lake: Lakehouse,
    clock: datetime,
    scd2_config: Scd2Config = STATUS_HISTORY,
    incremental: bool = False,
    screen: bool = False,
) -> RunReport:
    """Process new landing files through bronze, silver and gold.

    Stages share data only through persisted tables. A failed stage stops the downstream stages, and a rerun resumes
    from the persisted state. `scd2_config` and `incremental` are passed to `run_silver`, and `screen` to `run_bronze`.
    """
    set_up(lake)
    bronze_metrics = run_bronze(lake, clock, screen)
    silver_report = run_silver(lake, clock, scd2_config, incremental)
    return RunReport(bronze_metrics, silver_report, run_gold(lake, clock))
