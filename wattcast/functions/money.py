"""Penalty arithmetic: energy errors and their price under an asymmetric tariff.

An under-forecast (actual above forecast) is charged c_under per kWh, an
over-forecast c_over per kWh; energy in a slot is kW x slot hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec

FLAT_UNDER = 4.0
FLAT_OVER = 2.0


def under_kwh(y: Column, f: Column, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    return F.greatest(y - f, F.lit(0.0)) * spec.slot_hours


def over_kwh(y: Column, f: Column, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    return F.greatest(f - y, F.lit(0.0)) * spec.slot_hours


def flat_penalty(y: Column, f: Column, spec: SeriesSpec = DEFAULT_SPEC,
                 c_under: float = FLAT_UNDER, c_over: float = FLAT_OVER) -> Column:
    return F.lit(c_under) * under_kwh(y, f, spec) + F.lit(c_over) * over_kwh(y, f, spec)


def pinball(y: Column, f: Column, tau: Column) -> Column:
    """Quantile loss at level tau."""
    return tau * F.greatest(y - f, F.lit(0.0)) + (F.lit(1.0) - tau) * F.greatest(f - y, F.lit(0.0))


def optimal_tau(c_under: Column, c_over: Column) -> Column:
    """The cost-minimising quantile c_under / (c_under + c_over); null if both are 0."""
    total = c_under + c_over
    return F.when(total != 0, c_under / total)
