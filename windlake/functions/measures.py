"""Column expressions for power, energy and percentage calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    try_divide,
    when,
)

from windlake.functions import ColumnOrName, as_column
from windlake.functions.instants import SLOT_MINUTES

SLOT_HOURS = SLOT_MINUTES / 60

# Plausible range of anemometer wind speeds, in m/s.
MIN_WIND = 0.0
MAX_WIND = 40.0

_DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a number with optional sign, decimal point and exponent; return null for other text."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def canonical(measure: ColumnOrName) -> Column:
    """Normalize NaN to null and -0.0 to 0.0, so equal values have the same binary encoding."""
    return nanvl(measure, lit(None)) + 0.0


def is_finite(measure: ColumnOrName) -> Column:
    """Check that a measure is neither NaN nor infinite; return null for null input."""
    return F.abs(measure) < float("inf")


def is_plausible_wind(wind_speed: ColumnOrName) -> Column:
    """Check that a wind speed is in the plausible range (inclusive); return null for null input."""
    return as_column(wind_speed).between(MIN_WIND, MAX_WIND)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))


def total(measure: ColumnOrName) -> Column:
    """Aggregate function: sum a measure, returning 0 if there are no non-null values."""
    return coalesce(F.sum(measure), lit(0.0))


def energy_mwh(power_mw: ColumnOrName) -> Column:
    """Convert power in MW over one slot to energy in MWh."""
    return as_column(power_mw) * SLOT_HOURS


def total_energy_mwh(power_mw: ColumnOrName) -> Column:
    """Aggregate function: sum half-hourly power readings as MWh, returning 0 if there are none."""
    return energy_mwh(total(power_mw))


def slots_to_hours(slots: ColumnOrName) -> Column:
    """Convert a slot count to hours."""
    return as_column(slots) * SLOT_HOURS


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `percent` rounded to two decimal places using half-even rounding."""
    return bround(percent(numerator, denominator), 2)
