"""Job settings with the defaults of the daily service-time model.

All thresholds that decide which rows train the model live here, so a job can be re-run
with other values without touching the operators.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

# Operating hours of the evening delivery wave, in local time, in work-evening order.
ALLOWED_HOURS = (16, 17, 18, 19, 20, 21, 22, 23, 0, 1, 2, 3)

# Model inputs: three categorical columns and the encoded mean, in model order.
CATEGORICAL_FEATURES = ("area", "weekday", "hour")
FEATURE_COLUMNS = ("area", "weekday", "hour", "encoded_mean")
TARGET_COLUMN = "service_minutes"

# Columns the cleaning step needs before it can run.
REQUIRED_COLUMNS = ("completed_at", "area", "weekday", "hour", "service_minutes")

# Canonical code values of the item table.
STATUSES = ("DELIVERY_COMPLETE", "DELIVERY_FAILED", "RETURNED", "OUT_FOR_DELIVERY", "CANCELLED")
ROUTE_TYPES = ("REGULAR", "EXPRESS", "EXCLUDED")

# The scheduled run that follows the item snapshot; jobs default to it.
SNAPSHOT_AS_OF = dt.datetime(2026, 11, 1, 3, 0, 0)


@dataclasses.dataclass(frozen=True)
class Settings:
    """Parameters of extraction, cleaning, splitting and training."""

    as_of: dt.datetime = SNAPSHOT_AS_OF
    lookback_days: int = 90
    utc_offset_hours: int = 9
    volume_low: int = 5
    volume_high: int = 70
    completed_status: str = "DELIVERY_COMPLETE"
    failed_status: str = "DELIVERY_FAILED"
    excluded_route_type: str = "EXCLUDED"
    allowed_hours: tuple[int, ...] = ALLOWED_HOURS
    target_min_exclusive: float = 0.0
    target_max_inclusive: float = 20.0
    quartiles_kept: tuple[str, ...] = ("Q2", "Q3")
    train_fraction: float = 0.7
    valid_fraction: float = 0.8
    # Boosting: squared loss, shrinkage, ceiling, patience and leaf size of the daily model.
    max_rounds: int = 3000
    learning_rate: float = 0.03
    patience: int = 100
    min_rows_per_leaf: int = 30
    max_depth: int = 5
    seed: int = 42
    rounds_per_check: int = 20
    model_name: str = "svc-time"

    @property
    def cutoff(self) -> dt.datetime:
        """Start of the lookback window: as_of minus the lookback, not rounded to midnight."""
        return self.as_of - dt.timedelta(days=self.lookback_days)

    def with_as_of(self, as_of: dt.datetime) -> "Settings":
        return dataclasses.replace(self, as_of=as_of)


DEFAULT = Settings()
