"""The assembled model over one landing root: staging, overlay and both marts.

Frames are built lazily and shared, so a job that needs the institution mart
and the course mart composes them into a single Spark plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .plans import marts, overlay, staging
from .schemas import CURRENT_YEAR, mart_years
from .sources.tables import Inputs


class Model:
    """Derived tables of the model for one landing root, as of one current census year."""

    def __init__(self, spark: SparkSession, root: str, current_year: str = CURRENT_YEAR, newest_loads: bool = False):
        """With ``newest_loads`` only the newest load of every census row counts."""
        self.spark = spark
        self.root = root
        self.raw = Inputs(spark, root)
        self.newest_loads = newest_loads
        self.current_year = current_year
        self.years = mart_years(current_year)

    @cached_property
    def staged_institutions(self) -> DataFrame:
        census = staging.institution_latest_load(self.raw.institutions) if self.newest_loads else self.raw.institutions
        return staging.stage_institutions(census, self.raw.registry, self.current_year)

    @cached_property
    def staged_courses(self) -> DataFrame:
        return staging.stage_courses(self.course_latest_load if self.newest_loads else self.raw.courses)

    @cached_property
    def customer_status(self) -> DataFrame:
        return overlay.customer_status(self.raw.contracts)

    def _market_institutions(self, safe_keys: bool) -> DataFrame:
        return marts.market_institutions(
            self.staged_institutions,
            self.customer_status,
            staging.institution_quality_index(self.raw.quality),
            overlay.group_cluster_lookup(self.raw.group_clusters),
            overlay.holding_cluster_lookup(self.raw.holding_clusters),
            self.raw.membership,
            years=self.years,
            safe_keys=safe_keys,
        )

    @cached_property
    def market_institutions(self) -> DataFrame:
        return self._market_institutions(False)

    @cached_property
    def market_institutions_safe_keys(self) -> DataFrame:
        return self._market_institutions(True)

    @cached_property
    def market_courses(self) -> DataFrame:
        return marts.market_courses(self.staged_courses, self.years)

    @cached_property
    def current_registry(self) -> DataFrame:
        return staging.current_registry(self.raw.registry)

    @cached_property
    def course_latest_load(self) -> DataFrame:
        return staging.course_latest_load(self.raw.courses)

    def latest_courses(self, *columns: str) -> DataFrame:
        """Newest load of every course and year with the given measures and attributes only."""
        return staging.course_latest_load(self.raw.courses, columns)
