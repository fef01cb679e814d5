"""Study settings: windows, horizons, feature items, plausible ranges and outcome patterns.

Everything that defines *what* is computed lives in one frozen dataclass so that a
job can be re-aimed at another dataset (or another clinical definition) without
touching operator code.  ``ICU_PRESET`` holds the intensive-care deterioration
study: 6 h of observation, outcomes over the next 24 / 36 / 48 h.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Bedside vital-sign items: (itemid, feature name, plausible low, plausible high).
VITAL_ITEMS = (
    (220045, "heart_rate", 20.0, 250.0),
    (220179, "sbp", 40.0, 260.0),
    (220180, "dbp", 20.0, 200.0),
    (220210, "resp_rate", 4.0, 60.0),
    (220277, "spo2", 50.0, 100.0),
    (223761, "temperature_f", 85.0, 110.0),
    (220739, "gcs_eye", 1.0, 4.0),
    (223900, "gcs_verbal", 1.0, 5.0),
    (223901, "gcs_motor", 1.0, 6.0),
)

# Laboratory items: (itemid, feature name, plausible low, plausible high).
LAB_ITEMS = (
    (50813, "lactate", 0.1, 30.0),
    (51301, "wbc", 0.1, 100.0),
    (50912, "creatinine", 0.1, 20.0),
    (51265, "platelets", 1.0, 1500.0),
    (50882, "bicarbonate", 5.0, 50.0),
    (50971, "potassium", 1.5, 9.0),
    (50983, "sodium", 100.0, 180.0),
)

# Dictionary-label patterns (matched on the lower-cased label) for the outcome events.
VASOPRESSOR_PATTERN = "norepinephrine|epinephrine|dopamine|dobutamine|vasopressin|phenylephrine"
VENTILATION_PATTERN = "invasive.*vent|ventilation.*invasive"

# Predictor names that are outcomes or post-window facts, and substrings that betray one.
FORBIDDEN_NAMES = (
    "died_in_icu", "deteriorated_composite", "deathtime", "outtime",
    "dischtime", "hospital_expire_flag", "los_hours",
)
FORBIDDEN_SUBSTRINGS = (
    "death", "mortality", "deteriorat", "vasopressor", "ventilat",
    "discharge", "outtime", "expire", "los_hours",
)

# Summary statistics per feature, in the order they appear in the wide matrix.
STATISTICS = ("mean", "min", "max", "count", "last")

# Label columns that must never reach the model.
LABEL_COLUMNS = (
    "died_in_icu", "deteriorated_composite", "death_event", "vasopressor_event",
    "ventilation_event", "eligible",
)
ID_COLUMNS = ("stay_id", "subject_id", "hadm_id")

# Display units per feature (the monitor appends them to values and labels).
UNITS = (
    ("heart_rate", "bpm"),
    ("sbp", "mmHg"),
    ("dbp", "mmHg"),
    ("resp_rate", "breaths/min"),
    ("spo2", "%"),
    ("temperature_f", "°F"),
    ("lactate", "mmol/L"),
    ("bicarbonate", "mmol/L"),
    ("potassium", "mmol/L"),
    ("sodium", "mmol/L"),
    ("wbc", "10³/µL"),
    ("platelets", "10³/µL"),
    ("creatinine", "mg/dL"),
    ("age", "years"),
)

# Fixed wording for key features in written reports.
REPORT_LABELS = (
    ("sbp_min", "Minimum systolic blood pressure"),
    ("sbp_mean", "Mean systolic blood pressure"),
    ("dbp_min", "Minimum diastolic blood pressure"),
    ("resp_rate_mean", "Mean respiratory rate"),
    ("resp_rate_last", "Latest respiratory rate"),
    ("lactate_last", "Latest lactate"),
    ("lactate_mean", "Mean lactate"),
    ("lactate_count", "Lactate measurement count"),
    ("gcs_verbal_last", "Latest GCS verbal score"),
    ("gcs_eye_last", "Latest GCS eye score"),
    ("gcs_motor_last", "Latest GCS motor score"),
    ("spo2_min", "Minimum oxygen saturation"),
    ("spo2_last", "Latest oxygen saturation"),
    ("age", "Age"),
    ("shock_index", "Shock index"),
)

# Suffix wording for generic labels, tried in this order; only the first match applies.
SUFFIX_WORDS = (
    ("_mean", " mean"),
    ("_min", " minimum"),
    ("_max", " maximum"),
    ("_last", " latest"),
    ("_count", " measurement count"),
    ("_missing", " missingness indicator"),
)
PREFIX_WORDS = (
    ("first_careunit_", "Care unit: "),
    ("admission_type_", "Admission type: "),
)

# Ordered fallback candidates for the four dependence plots.
DEPENDENCE_GROUPS = (
    ("sbp_min", "sbp_last", "sbp_mean", "dbp_min"),
    ("resp_rate_mean", "resp_rate_last", "resp_rate_max"),
    ("lactate_last", "lactate_mean", "lactate_max", "lactate_min"),
    ("gcs_verbal_last", "gcs_verbal_mean", "gcs_eye_last", "gcs_motor_last"),
)

# Hyper-parameter grids searched per model family.
LOGISTIC_C_GRID = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)
FOREST_GRID = {
    "n_trees": (200, 400, 600),
    "max_depth": (3, 5, 8, None),
    "min_leaf": (1, 5, 10, 20),
}
BOOSTED_GRID = {
    "n_trees": (100, 200, 400),
    "max_depth": (2, 3, 4, 5),
    "rate": (0.01, 0.03, 0.05, 0.1),
    "subsample": (0.7, 0.85, 1.0),
}
BOOSTED_BEST = {"n_trees": 400, "max_depth": 4, "rate": 0.05, "subsample": 0.85}
FOREST_SETTINGS = {"n_trees": 400, "max_depth": 8, "min_leaf": 5}


@dataclass(frozen=True)
class Study:
    """Windows, items and outcome definitions of one early-warning study."""

    observation_hours: int = 6
    min_stay_hours: int = 12
    horizons: tuple = (24, 36, 48)
    primary_horizon: int = 24
    vital_items: tuple = VITAL_ITEMS
    lab_items: tuple = LAB_ITEMS
    vasopressor_pattern: str = VASOPRESSOR_PATTERN
    ventilation_pattern: str = VENTILATION_PATTERN
    forbidden_names: tuple = FORBIDDEN_NAMES
    forbidden_substrings: tuple = FORBIDDEN_SUBSTRINGS
    window_tolerance_hours: float = 1e-9
    test_share: float = 0.2
    tuning_folds: int = 5
    calibration_folds: int = 3
    explained_rows: int = 2000
    seed: int = 42
    threshold: float = 0.5
    moderate_risk: float = 0.30
    high_risk: float = 0.50

    @property
    def items(self) -> tuple:
        """(source, itemid, name, low, high) for every feature item."""
        return tuple(("vital",) + i for i in self.vital_items) + tuple(("lab",) + i for i in self.lab_items)

    @property
    def vital_names(self) -> list:
        return sorted(name for _, name, _, _ in self.vital_items)

    @property
    def lab_names(self) -> list:
        return sorted(name for _, name, _, _ in self.lab_items)

    @property
    def feature_names(self) -> list:
        """Vital then lab feature names, each block alphabetical (matrix order)."""
        return self.vital_names + self.lab_names

    @property
    def max_horizon(self) -> int:
        return max(self.horizons)

    def window_settings(self, horizon: int | None = None) -> dict:
        """The observation / prediction window settings stored with staged data."""
        h = self.primary_horizon if horizon is None else horizon
        return {
            "observation_window_hours": self.observation_hours,
            "prediction_window_hours": h,
            "prediction_start_hour": self.observation_hours,
            "prediction_end_hour": self.observation_hours + h,
        }

    def with_(self, **changes) -> "Study":
        return replace(self, **changes)


ICU_PRESET = Study()
