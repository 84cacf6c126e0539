"""Parameters of the daily job chain, gathered in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class OosConfig:
    """Tunable constants of the forecast and stock-out rules.

    Money values are in the currency of the sales lines (GBP); durations are in
    days. The defaults are the values the daily run uses.
    """

    # Stock-out threshold: max(threshold_floor, forecast x threshold_days).
    threshold_floor: float = 5.0
    threshold_days: float = 1.0
    # Reorder amount tops the balance up to forecast x buffer_days.
    buffer_days: float = 2.0
    # Tier cuts on mean daily sales: T1 at or above tier1_min, T2 at or above tier2_min.
    tier1_min: float = 30.0
    tier2_min: float = 8.0
    # Trend factor clip per tier, as (low, high).
    trend_clip_t1: tuple[float, float] = (0.5, 5.0)
    trend_clip_t2: tuple[float, float] = (0.5, 3.0)
    trend_clip_t3: tuple[float, float] = (0.5, 1.5)
    # Each product's daily sales are capped at this percentile of its own days.
    winsor_pct: float = 0.95
    # Bias correction clip, as (low, high).
    bias_clip: tuple[float, float] = (0.5, 3.0)
    # Holdout length and trend window, counted back from the anchor day M.
    holdout_days: int = 7
    trend_window_days: int = 45
    # Days of sales behind the stand-in balance, and its cover range and seed.
    balance_lookback_days: int = 3
    cover_low: float = 0.3
    cover_high: float = 1.5
    cover_seed: int = 42
    # Balance colour bands.
    green_min: float = 80.0
    amber_min: float = 25.0

    def trend_clip(self, tier: str) -> tuple[float, float]:
        return {"T1": self.trend_clip_t1, "T2": self.trend_clip_t2}.get(tier, self.trend_clip_t3)


DEFAULT_CONFIG = OosConfig()
