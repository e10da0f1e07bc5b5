"""Definitions shared by all jobs: key columns, features and the prediction target."""

from dataclasses import dataclass

# Identifies an aircraft-day, the grain of features, labels and predictions.
KEY_COLUMNS = ("aircraftid", "timeid")

# Daily utilization metrics, in table column order.
UTILIZATION_COLUMNS = ("flightcycles", "flighthours", "delayedminutes")

# Model inputs, in feature vector order. Saved models refer to them by position.
FEATURES = ("flighthours", "flightcycles", "delayedminutes", "sensor_avg")

MATRIX_COLUMNS = (*KEY_COLUMNS, *UTILIZATION_COLUMNS, "sensor_avg", "label")

# A score strictly above this raises an alert.
ALERT_THRESHOLD = 0.5

DEFAULT_SEED = 7


@dataclass(frozen=True)
class Target:
    """Prediction target: an interruption caused by `subsystem` on a given day or within the next `horizon_days`."""

    subsystem: str = "3453"
    horizon_days: int = 7

    def __post_init__(self) -> None:
        if not isinstance(self.subsystem, str):
            raise ValueError(f"subsystem must be text, got {self.subsystem!r}")
        if not isinstance(self.horizon_days, int) or self.horizon_days < 0:
            raise ValueError(
                f"horizon_days must be a whole number from 0, got {self.horizon_days!r}"
            )


DEFAULT_TARGET = Target()
