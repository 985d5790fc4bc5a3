"""The thirteen analysis results, computed from the layered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dongflow.plans import evidence, questions, services
from dongflow.plans.layers import Layers
from dongflow.plans.marts import METRICS
from dongflow.sources.storage import cut_lineage

# Result tables of the analysis job, in the order they are written.
RESULT_TABLES = (
    "top_subway_inflow",
    "top_living_population",
    "top_stay_index",
    "top_consumption_index",
    "top_conversion_score",
    "time_slot_pattern",
    "dong_market_type",
    "top_dong_time_profile",
    "dong_service_sales_mix",
    "top_dong_service_top5",
    "night_sales_pattern",
    "result_interpretation_support",
    "question_answer_evidence",
)

# Ranking result of each metric.
RANKING_OF = {m: f"top_{m}" for m in METRICS}


class Results:
    """Result DataFrames over one :class:`Layers` instance.

    With ``materialize`` the quarterly mart and the service mix (both small:
    one row per quarter, dong and band, or per dong and service) are computed
    once and checkpointed, so every result built here reads them instead of
    re-planning the whole preparation in each branch.
    """

    def __init__(self, layers: Layers, materialize: bool = False):
        self.layers = layers
        self.materialize = materialize
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def mart(self) -> DataFrame:
        if not self.materialize:
            return self.layers.analysis_mart_quarter
        return self._memo("mart", lambda: cut_lineage(self.layers.analysis_mart_quarter))

    def ranking(self, metric: str, k: int = 20) -> DataFrame:
        return self._memo(f"rank:{metric}:{k}", lambda: questions.top_metric(self.mart, metric, k))

    def rankings(self, k: int = 20) -> dict[str, DataFrame]:
        return {m: self.ranking(m, k) for m in METRICS}

    def time_slot_pattern(self, k: int = 20) -> DataFrame:
        return self._memo(f"slots:{k}", lambda: questions.time_slot_pattern(self.mart, k))

    def dong_market_type(self) -> DataFrame:
        return self._memo("types", lambda: questions.dong_market_type(self.mart))

    def top_dong_time_profile(self, k: int = 10) -> DataFrame:
        return questions.top_dong_time_profile(self.mart, k)

    def dong_service_sales_mix(self, k: int = 10) -> DataFrame:
        def build() -> DataFrame:
            mix = services.dong_service_sales_mix(
                self.layers.clean_market_sales, self.layers.market_dong_bridge, k
            )
            return cut_lineage(mix) if self.materialize else mix

        return self._memo(f"mix:{k}", build)

    def top_dong_service_top5(self, k: int = 5) -> DataFrame:
        return services.top_dong_service_top5(
            self.mart, self.layers.clean_market_sales, self.layers.market_dong_bridge, k=k
        )

    def night_sales_pattern(self, k: int = 50) -> DataFrame:
        return questions.night_sales_pattern(self.mart, k)

    def result_interpretation_support(self) -> DataFrame:
        return evidence.result_interpretation_support(
            self.rankings(), self.layers.market_dong_bridge, self.dong_service_sales_mix(), self.mart
        )

    def question_answer_evidence(self) -> DataFrame:
        return evidence.question_answer_evidence(
            self.rankings(),
            self.time_slot_pattern(10),
            self.dong_market_type(),
            self.layers.market_dong_bridge,
            self.dong_service_sales_mix(),
            self.mart,
        )

    def result(self, name: str) -> DataFrame:
        """A result table by name, with its default parameters."""
        if name.startswith("top_") and name[4:] in METRICS:
            return self.ranking(name[4:])
        builders = {
            "time_slot_pattern": self.time_slot_pattern,
            "dong_market_type": self.dong_market_type,
            "top_dong_time_profile": self.top_dong_time_profile,
            "dong_service_sales_mix": self.dong_service_sales_mix,
            "top_dong_service_top5": self.top_dong_service_top5,
            "night_sales_pattern": self.night_sales_pattern,
            "result_interpretation_support": self.result_interpretation_support,
            "question_answer_evidence": self.question_answer_evidence,
        }
        return builders[name]()


def as_read_back(df: DataFrame) -> DataFrame:
    """Apply the typed read-back rules to an in-memory result: NULL text becomes ''."""
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def labeled_evidence_from(results: dict[str, DataFrame]) -> DataFrame:
    """labeled_evidence from result tables (as read back) keyed by result name."""
    return evidence.labeled_evidence(
        {m: results[RANKING_OF[m]] for m in METRICS},
        results["time_slot_pattern"],
        results["dong_market_type"],
        results["dong_service_sales_mix"],
    )
