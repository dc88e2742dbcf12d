"""Column expressions for vehicle telemetry signals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epochlab.study import AUTOMATION_LEVELS, MAX_SPEED_MPH

DEFAULT_LEVEL = "L2"

# Above this value, a double loses microsecond precision.
_MAX_TS_MICRO = 9e15


def automation_level() -> Column:
    """Return L0 or L1 (adaptive cruise off or on) if lane keeping is not steering, otherwise L2.

    Missing and unexpected state codes also map to L2. ``is_state_code_missing`` detects the former.
    """
    is_manual = F.col("lkas_mode").isin(0, 1)
    acc_active = F.col("acc_active")
    level = F.when(is_manual & (acc_active == 0), "L0").when(
        is_manual & (acc_active == 1), "L1"
    )
    return level.otherwise(DEFAULT_LEVEL)


def level_number(name: str = "automation_level") -> Column:
    """Map L0, L1 and L2 to 0, 1 and 2, and any other value to null."""
    cases = (
        F.when(F.col(name) == level, n) for n, level in enumerate(AUTOMATION_LEVELS)
    )
    return F.coalesce(*cases)


def is_state_code_missing() -> Column:
    return F.col("acc_active").isNull() | F.col("lkas_mode").isNull()


def has_reading(name: str) -> Column:
    """Check that the value is neither null nor NaN. Never returns null."""
    return F.col(name).isNotNull() & ~F.isnan(name)


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(name) < float("inf"), F.col(name))


def plausible_speed() -> Column:
    """Return the vehicle speed, replacing out-of-range sensor spikes with null."""
    speed = F.col("vehicle_speed_mph")
    return F.when(speed.between(0, MAX_SPEED_MPH), speed)


def has_valid_timestamp() -> Column:
    """Check that ``ts_micro`` is in range. Never returns null. Values from an unset clock pass."""
    return F.coalesce(F.col("ts_micro").between(0, _MAX_TS_MICRO), F.lit(False))
