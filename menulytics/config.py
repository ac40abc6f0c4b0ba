"""Thresholds and sizes used by the analyses, in one frozen dataclass."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisConfig:
    # Cleaning gates.
    max_dropped_menu_share: float = 0.05
    max_bad_date_share: float = 0.05
    max_unmatched_sales_share: float = 0.20
    # Menu engineering: quantile of volume and margin by menu size.
    small_menu_items: int = 30
    small_menu_quantile: float = 0.70
    medium_menu_items: int = 80
    medium_menu_quantile: float = 0.60
    volume_quantile: float = 0.50
    margin_quantile: float = 0.50
    # Staff: assumed yearly hours per rostered person.
    yearly_hours_per_staff: float = 1920.0
    attendance_share: float = 0.6
    shift_hours: float = 8.0
    # Scenarios.
    elasticity: float = -1.0
    direction_band: float = 100.0
    # Insights.
    insight_confidence: float = 0.6
    insight_target_uplift: float = 0.05
    # Reports.
    top_items: int = 10
    top_staff: int = 20
    # Health gate.
    min_health_score: float = 60.0
    # Seed of the imputed cost shares of derived menus.
    cost_seed: int = 2025


DEFAULT_CONFIG = AnalysisConfig()
