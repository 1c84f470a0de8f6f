"""Domain constants and the series specification shared by every job.

All times are local wall-clock slot starts without a zone. A slot is one
cadence step (15 minutes by default); energy in a slot is kW x slot hours.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# English month abbreviations, in calendar order, used to parse stamps.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Weather measures reported by a station, in model order.
WEATHER_MEASURES = ("act_temp", "act_heat_index", "act_humidity", "act_rain", "cool_factor")

# Issued forecast models and the quantile each one targets.
MODEL_TAUS = {"mse": 0.5, "q667": 2.0 / 3.0, "q75": 0.75, "p10": 0.1, "p90": 0.9}

# Fixed order used to break ties between candidate forecasts.
CANDIDATE_ORDER = ("naive", "mse", "q667", "q75", "p10", "p90")

# The seven strategies of the tariff what-if, in report order.
STRATEGIES = ("naive", "mse_raw", "q667_raw", "hybrid_raw", "mse_corr", "q60_corr", "hybrid_corr")

# Multiplier of the 2/3 quantile that gives the "q60" strategy.
Q60_SCALE = 0.993

# Band fallbacks when a quantile model is missing: factor of the 2/3 quantile.
FALLBACK_FACTORS = {"q75": 1.0, "p10": 0.85, "p90": 1.15}

# The 31 model features, in model order.
TEMPORAL_FEATURES = ("hour", "minute", "day_of_week", "month", "year", "quarter", "is_weekend",
                     "is_peak_hour", "slot", "sin_hour", "cos_hour", "sin_dow", "cos_dow",
                     "sin_month", "cos_month")
HOLIDAY_FEATURES = ("is_holiday", "days_to_next_holiday", "days_since_last_holiday")
REGIME_FEATURES = ("is_covid_period",)
HISTORY_FEATURES = ("lag_192", "lag_288", "lag_672", "rolling_mean_672", "rolling_std_672")
WEATHER_FEATURES = ("act_temp", "act_heat_index", "act_humidity", "act_rain", "cool_factor",
                    "temp_squared", "heat_index_x_peak")
FEATURES = TEMPORAL_FEATURES + HOLIDAY_FEATURES + REGIME_FEATURES + HISTORY_FEATURES + WEATHER_FEATURES

TS = dt.datetime


@dataclass(frozen=True)
class SeriesSpec:
    """How a metered series is laid out and judged.

    Defaults are those of a 15-minute feeder forecast two days ahead with an
    evening peak from 18:00 to 21:59.
    """

    key: str = "series_id"
    time: str = "ts"
    value: str = "load_kw"
    slot_minutes: int = 15
    horizon_slots: int = 192
    peak_first_hour: int = 18
    peak_last_hour: int = 21
    # The daily-profile ratio uses a narrower evening window (slots 72..83).
    profile_peak_slots: tuple[int, int] = (72, 83)
    profile_trough_slots: tuple[int, int] = (8, 15)
    lags: tuple[int, ...] = (192, 288, 672)
    rolling_width: int = 672
    rolling_shift: int = 192
    naive_lag_slots: int = 672
    late_hours: float = 24.0
    # Regime flag: inclusive bounds.
    covid_start: dt.datetime = TS(2020, 3, 1)
    covid_end: dt.datetime = TS(2020, 6, 30)
    # Three-way time split: train to the end of Sep 2019, dev to the end of 2019.
    dev_start: dt.datetime = TS(2019, 10, 1)
    validation_start: dt.datetime = TS(2020, 1, 1)
    eval_head_rows: int = 1344

    @property
    def slots_per_day(self) -> int:
        return 24 * 60 // self.slot_minutes

    @property
    def slot_hours(self) -> float:
        return self.slot_minutes / 60.0


DEFAULT_SPEC = SeriesSpec()


@dataclass(frozen=True)
class Era:
    """A labelled time range; None means open on that side. Bounds are inclusive
    unless the matching *_exclusive flag is set."""

    name: str
    start: dt.datetime | None
    end: dt.datetime | None
    start_exclusive: bool = False
    end_exclusive: bool = False


# Regime eras of the demand-shock analysis; they may overlap.
REGIME_ERAS = (
    Era("pre_covid", None, TS(2020, 3, 1), end_exclusive=True),
    Era("covid", TS(2020, 3, 1), TS(2020, 6, 30)),
    Era("post_covid", TS(2020, 6, 30), None, start_exclusive=True),
    Era("prior_window", TS(2019, 3, 1), TS(2019, 6, 30)),
    Era("recovery", TS(2021, 1, 1), None),
)

# Whole-month eras of the structural-break comparison: (name, first day, last day).
BREAK_ERAS = (
    ("pre", dt.date(2019, 3, 1), dt.date(2019, 6, 30)),
    ("during", dt.date(2020, 3, 1), dt.date(2020, 6, 30)),
    ("post", dt.date(2021, 3, 1), dt.date(2021, 4, 30)),
)


@dataclass(frozen=True)
class BoostSettings:
    """Gradient boosting settings; defaults follow the cost-aware forecaster."""

    max_rounds: int = 1000
    learning_rate: float = 0.05
    max_depth: int = 7
    min_rows_per_leaf: int = 50
    patience: int = 50
    # The share of the stopping loss that must go within `patience` rounds for training to go on.
    least_gain: float = 0.001
    max_bins: int = 64


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings of the comparison model; every split considers all features."""

    trees: int = 200
    max_depth: int = 15
    min_rows_per_leaf: int = 50
    seed: int = 42
    max_bins: int = 32
