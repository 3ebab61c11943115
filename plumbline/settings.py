"""Settings of the research runs, with their defaults."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from plumbline.functions.numeric import TRADING_DAYS


@dataclass(frozen=True)
class Lookback:
    """A trailing window of trading days and the minimum coverage required of a series."""

    days: int = TRADING_DAYS
    min_coverage: float = 0.9

    @property
    def min_obs(self) -> int:
        return math.ceil(self.days * self.min_coverage - 1e-9)


@dataclass(frozen=True)
class TimingSettings:
    """Factor timing horizons and the minimum history for a valid signal, both in observations."""

    enabled: bool = True
    horizons: Sequence[int] = (21, 63, 252)
    min_obs: int = 500


@dataclass(frozen=True)
class AllocationSettings:
    """Strategic asset allocation (SAA): the base allocation and risk aversion by profile."""

    enabled: bool = True
    base_saa_id: str = "GLOBAL_MULTI_ASSET"
    risk_aversion: Mapping[str, float] = field(
        default_factory=lambda: {"low": 2.0, "base": 3.0, "high": 4.0}
    )


@dataclass(frozen=True)
class RiskSettings:
    """Lookback windows for the risk job, in trading days, and the minimum coverage per series."""

    vol_lookback_days: int = TRADING_DAYS
    corr_lookback_days: int = TRADING_DAYS
    min_data_coverage: float = 0.9

    @property
    def volatility_lookback(self) -> Lookback:
        return Lookback(self.vol_lookback_days, self.min_data_coverage)

    @property
    def correlation_lookback(self) -> Lookback:
        return Lookback(self.corr_lookback_days, self.min_data_coverage)


@dataclass(frozen=True)
class Feed:
    """A dashboard feed.

    `file` is the path of the latest copy, either absolute or relative to the output directory.
    """

    cadence: str
    name: str
    description: str = ""
    file: str | None = None

    @property
    def target(self) -> str:
        return self.file or f"dashboards/{self.cadence}_{self.name}.json"


# The dashboard feeds that are published unless others are configured.
DEFAULT_FEEDS = (
    Feed(
        "daily",
        "cross_asset_heatmap",
        "Daily performance and volatility snapshot across asset classes.",
    ),
    Feed("daily", "risk_factors_summary", "Key risk factor moves and z-scores."),
    Feed("weekly", "factor_timing_grid"),
    Feed("weekly", "drawdown_summary"),
    Feed("monthly", "saa_proposals"),
)

# An asset class with coverage strictly below this threshold raises an alert.
COVERAGE_ALERT_THRESHOLD = 0.8


@dataclass(frozen=True)
class QualityGateSettings:
    """Coverage, staleness and bad-row thresholds an asset class load must meet to be published."""

    min_coverage: float = COVERAGE_ALERT_THRESHOLD
    max_stale_percent: float = 20
    max_bad_percent: float = 1


@dataclass(frozen=True)
class ResearchSettings:
    timing: TimingSettings = TimingSettings()
    allocation: AllocationSettings = field(default_factory=AllocationSettings)
    feeds: Sequence[Feed] = DEFAULT_FEEDS
    alert_below: float = COVERAGE_ALERT_THRESHOLD
    risk: RiskSettings = RiskSettings()
    gate: QualityGateSettings = QualityGateSettings()

    @classmethod
    def from_mapping(cls, config: Mapping) -> "ResearchSettings":
        """Build settings from parsed YAML or JSON. Missing keys use defaults; unknown keys fail."""
        parsers = {
            "timing": lambda section: TimingSettings(**section),
            "allocation": lambda section: AllocationSettings(**section),
            "risk": lambda section: RiskSettings(**section),
            "gate": lambda section: QualityGateSettings(**section),
            "feeds": lambda section: tuple(Feed(**feed) for feed in section),
        }
        parsed = {
            name: parse(config[name])
            for name, parse in parsers.items()
            if name in config
        }
        return cls(**{**config, **parsed})
