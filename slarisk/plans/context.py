"""One data folder as a lazily built set of inputs shared by the reports of a job.

``TicketData`` reads each table at most once per job, fits the feature spec once on the
whole current history and loads the current models once, so that every report of a
job reads the same current history and the same scores.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from slarisk.operators import scoring
from slarisk.operators.features import FeatureSpec, fit_feature_spec
from slarisk.plans.history_spec import history_spec
from slarisk.sources import tables
from slarisk.sources.history import current_tickets


class TicketData:
    """Inputs of one data folder: raw tables, current history, spec, models and scores."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        backend: str = "vectorized",
        spec: FeatureSpec | None = None,
        spec_path: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.backend = backend
        self._spec = spec
        self._spec_path = spec_path

    @cached_property
    def tickets(self) -> DataFrame:
        return tables.read_tickets(self.spark, self.data_dir)

    @cached_property
    def buildings(self) -> DataFrame:
        return tables.read_buildings(self.spark, self.data_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.data_dir)

    @cached_property
    def export_lines(self) -> DataFrame:
        return tables.read_export_lines(self.spark, self.data_dir)

    @cached_property
    def history_export_lines(self) -> DataFrame:
        return tables.read_history_export_lines(self.spark, self.data_dir)

    @cached_property
    def model_documents(self) -> DataFrame:
        return tables.read_model_documents(self.spark, self.data_dir)

    @cached_property
    def current(self) -> DataFrame:
        """The current version of every ticket."""
        return current_tickets(self.tickets)

    @cached_property
    def spec(self) -> FeatureSpec:
        """The encoding state: given, else the one kept in ``spec_path`` (a folder the caller owns) for
        the history as it is now, else fitted on the whole current history."""
        if self._spec is not None:
            return self._spec
        if self._spec_path is not None:
            return history_spec(self.spark, tables.table_path(self.data_dir, tables.TICKETS), self._spec_path)
        return fit_feature_spec(self.current)

    @cached_property
    def models(self) -> scoring.RiskModels:
        """The current classifier and regressor with the history's spec."""
        return scoring.load_risk_models(self.model_documents, self.spec)

    @cached_property
    def scored(self) -> DataFrame:
        """The current history with the five score columns (lazy; callers may persist it)."""
        return scoring.score(self.current, self.models, self.backend)
