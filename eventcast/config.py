"""Column names and default parameters of the forecasting flow.

Everything here is a default: each function takes the names and parameters
as arguments, so the same code runs on other unit, time and event columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

UNIT = "BusinessUnit"
DAY = "DateKey"
WEEKDAY = "WeekDay"
EVENT = "event"
CLASSIFICATION = "eventClassification"
EVENT_TYPE = "eventType"
EVENT_DAY_TEXT = "eventOccurredDatelday"
EVENT_TIME_TEXT = "eventOccurredDate"

INCIDENT = "event_Incident"
OBSERVATION = "event_Observation"
LABEL = "event_Incident_Prediction_Rolling"

# Units, values and patterns the main flow filters on.
EXCLUDED_UNITS = ["Central Support"]
MODELLED_UNITS = ["West", "East", "Midcon", "North"]
EXCLUDED_EVENT_TYPE = "Material Release"
OWN_COMPANY = "HomeCo"

# Known values of the two pivoted categories, in reporting order.
EVENT_VALUES = ["Incident", "Observation", "Near Miss", "Hazard ID"]
CLASSIFICATION_VALUES = [
    "Safe",
    "At Risk",
    "Positive Recognition",
    "Recordable",
    "First Aid",
    "Property Damage",
    "Environmental",
    "Vehicle Incident",
]

# Main flow: trailing windows in panel rows, forward horizon, start day.
WINDOWS = [3, 7, 14, 30, 45]
HORIZON = 14
START_DAY = date(2018, 1, 1)
BACKTEST_CUTOFF = date(2018, 6, 10)
SEED = 9

# Sweep flow: its own windows and the horizons it scores.
SWEEP_WINDOWS = [3, 7, 15, 30]
SWEEP_HORIZONS = list(range(1, 8))

# Early variant: windows ending a week back on the dense panel.
EARLY_WINDOWS = [7, 15]
EARLY_LAG = 7


def rolling_name(measure: str, n: int) -> str:
    """Name of the trailing sum of ``measure`` over ``n`` rows."""
    return f"{measure}_Rolling{n}"


def predictor_names(windows: list[int] = WINDOWS) -> list[str]:
    """WeekDay, then incident sums, then observation sums, shortest first."""
    return (
        [WEEKDAY]
        + [rolling_name(INCIDENT, n) for n in windows]
        + [rolling_name(OBSERVATION, n) for n in windows]
    )


PREDICTORS = predictor_names(WINDOWS)
SWEEP_PREDICTORS = predictor_names(SWEEP_WINDOWS)


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings. Every predictor is tried at each split."""

    num_trees: int = 40
    seed: int = SEED
    max_depth: int = 10
    max_bins: int = 32
    min_instances_per_node: int = 1
    # Forest fits submitted at once; each is a small distributed job, so a
    # large cluster can take many more than a laptop.
    fit_threads: int = 8


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters of the main forecasting flow."""

    windows: list[int] = field(default_factory=lambda: list(WINDOWS))
    horizon: int = HORIZON
    start_day: date = START_DAY
    test_fraction: float = 0.2
    folds: int = 3
    seed: int = SEED
    forest: ForestParams = field(default_factory=ForestParams)

    @property
    def predictors(self) -> list[str]:
        return predictor_names(self.windows)
