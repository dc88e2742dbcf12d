"""Exact frame and count arithmetic. Doubles would truncate 969 / 30 to the wrong millisecond."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epochlab.study import FPS


def truncating_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    return truncating_div(value, divisor) - (value % divisor < 0).cast("bigint")


def truncated_seconds(frames: Column, fps: int = FPS, decimals: int = 3) -> Column:
    """Convert a frame count to seconds, truncated toward zero to ``decimals`` places."""
    scale = 10**decimals
    fraction = truncating_div(frames % fps * scale, fps).cast("decimal(10,0)") / scale
    return (truncating_div(frames, fps).cast("decimal(19,0)") + fraction).cast("double")


def format_timecode(frames: Column, fps: int = FPS) -> Column:
    """Format a frame count as ``HH:MM:SS.mmm``, truncated to whole milliseconds."""
    seconds = truncating_div(frames, fps)
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        truncating_div(seconds, 3600),
        truncating_div(seconds, 60) % 60,
        seconds % 60,
        truncating_div(frames % fps * 1000, fps),
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half-even to two decimals, or null if ``total`` is 0."""
    unrounded = F.try_divide(
        part.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")
    )
    return F.bround(unrounded, 2).cast("double")
