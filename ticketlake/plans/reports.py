"""Publish an environment's quality checks, reports and model outputs as gold tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from ticketlake.analytics import (
    backlog,
    duplicates,
    handoffs,
    journeys,
    lifecycle,
    owner_load,
    repeats,
    sampling,
    service_levels,
    sketches,
)
from ticketlake.lakehouse import Lakehouse
from ticketlake.models import intake, outcomes, routing, themes, workloads
from ticketlake.operators.recorded import compute_net_changes
from ticketlake.quality import bronze, drift, landing, reconciliation, silver, spelling
from ticketlake.sources.landing import read_files
from ticketlake.sources.tables import Table

# Inputs from outside the lakehouse that some reports require.
EXTERNAL_INPUTS = {
    "source": "a snapshot of the source store",
    "targets": "the target hours of each order type",
    "holidays": "the holidays of each location",
}


@dataclass(frozen=True)
class ReportInputs:
    """Inputs available to a report. The last `days` days before `clock` are the trend and model evaluation window."""

    lake: Lakehouse
    clock: datetime
    days: int = 28
    outside: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def since(self) -> datetime:
        return self.clock - timedelta(days=self.days)

    @property
    def source(self) -> DataFrame:
        return self.given("source")

    @property
    def landed(self) -> DataFrame:
        return read_files(self.lake.spark, self.lake.landing)

    @property
    def bronze(self) -> DataFrame:
        return self.lake.bronze().read()

    @property
    def silver(self) -> DataFrame:
        return self.lake.silver().read()

    def given(self, name: str) -> DataFrame:
        """Return the DataFrame for one of the `EXTERNAL_INPUTS`, raising `ValueError` if it was not provided."""
        if name not in self.outside:
            raise ValueError(f"This report needs {EXTERNAL_INPUTS[name]}")
        return self.outside[name]


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "column_profile": lambda inputs: landing.profile_columns(inputs.landed),
    "bronze_audit": lambda inputs: bronze.audit_bronze(inputs.bronze),
    "file_lineage": lambda inputs: bronze.compute_file_lineage(inputs.bronze),
    "conflicting_updates": lambda inputs: bronze.find_conflicting_updates(
        inputs.bronze
    ),
    "late_arrivals": lambda inputs: bronze.summarize_late_arrivals(inputs.bronze),
    "volume_anomalies": lambda inputs: bronze.detect_volume_anomalies(inputs.bronze),
    "value_drift": lambda inputs: drift.compute_weekly_drift(inputs.bronze),
    "stage_counts": lambda inputs: silver.count_rows_per_stage(inputs.bronze),
    "silver_audit": lambda inputs: silver.audit_silver(inputs.silver),
    "integrity": lambda inputs: silver.check_integrity(inputs.silver),
    "stale_attributes": lambda inputs: silver.find_stale_attributes(
        inputs.bronze, inputs.silver
    ),
    "spelling_variants": lambda inputs: spelling.find_spelling_variants(inputs.silver),
    "reconciliation": lambda inputs: reconciliation.reconcile_statuses(
        inputs.source, inputs.silver
    ),
    "change_feed": lambda inputs: compute_net_changes(
        inputs.silver, inputs.since, inputs.clock
    ),
    "states_as_of": lambda inputs: backlog.get_states_as_of(
        inputs.silver, [inputs.clock]
    ),
    "daily_backlog": lambda inputs: backlog.compute_daily_backlog(
        inputs.silver, inputs.since.date(), inputs.clock.date()
    ),
    "pending_ages": lambda inputs: backlog.count_pending_by_age(
        inputs.silver, inputs.clock.date()
    ),
    "top_pending_owners": lambda inputs: backlog.get_top_pending_owners(inputs.silver),
    "review_sample": lambda inputs: sampling.sample_requests(
        inputs.silver, size=5, seed=inputs.clock.toordinal()
    ),
    "repeat_rates": lambda inputs: repeats.compute_repeat_rates(inputs.silver),
    "status_transitions": lambda inputs: lifecycle.aggregate_transitions(inputs.bronze),
    "milestones": lambda inputs: journeys.compute_milestones(inputs.bronze),
    "status_paths": lambda inputs: journeys.compute_status_paths(inputs.bronze),
    "reopenings": lambda inputs: lifecycle.find_reopened_requests(inputs.bronze),
    "intake_and_closure": lambda inputs: lifecycle.compute_intake_and_closure(
        inputs.bronze
    ),
    "outcome_probabilities": lambda inputs: lifecycle.compute_outcome_probabilities(
        inputs.bronze
    ),
    "resolution_hours": lambda inputs: service_levels.compute_resolution_hours(
        inputs.bronze
    ),
    "target_attainment": lambda inputs: service_levels.compute_sla_attainment(
        inputs.bronze, inputs.given("targets"), inputs.given("holidays")
    ),
    "survival_curves": lambda inputs: service_levels.compute_survival_curves(
        inputs.bronze
    ),
    "handoff_pairs": lambda inputs: handoffs.aggregate_handoff_pairs(inputs.bronze),
    "handoff_rank": lambda inputs: handoffs.rank_owners(inputs.bronze),
    "peak_loads": lambda inputs: owner_load.compute_peak_loads(inputs.bronze),
    "duplicate_groups": lambda inputs: duplicates.find_duplicate_groups(inputs.bronze),
    "original_statuses": lambda inputs: duplicates.get_original_statuses(inputs.bronze),
    "active_requests": lambda inputs: sketches.active_requests(
        sketches.build_daily_activity_sketches(inputs.bronze)
    ),
    "lag_quantiles": lambda inputs: sketches.estimate_weekly_lag_quantiles(
        inputs.bronze
    ),
    "heavy_hitters": lambda inputs: sketches.find_heavy_hitters(inputs.bronze),
    "failure_risks": lambda inputs: outcomes.predict_failures(
        inputs.bronze, inputs.since
    ).predictions,
    "expected_durations": lambda inputs: outcomes.predict_durations(
        inputs.bronze, inputs.since
    ).predictions,
    "proposed_departments": lambda inputs: routing.predict_departments(
        inputs.source, inputs.since
    ).predictions,
    "intake_forecast": lambda inputs: intake.forecast_intake(
        inputs.source, inputs.clock.date(), inputs.days
    ).predictions,
    "owner_profiles": lambda inputs: workloads.cluster_workloads(inputs.silver).owners,
    "failure_themes": lambda inputs: themes.extract_failure_themes(inputs.bronze),
}


def publish_report(name: str, inputs: ReportInputs) -> Table:
    """Run the report and overwrite the gold table of the same name."""
    table = inputs.lake.table("gold", name)
    table.overwrite(REPORTS[name](inputs))
    return table
