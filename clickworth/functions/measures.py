"""Per-session ratios, rounding and flooring used by the features and the submission."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four canonical event types, compared by exact spelling.
EVENT_TYPES = ("view", "add_to_cart", "remove_from_cart", "buy")


def events_per_sec(events: Column, duration: Column) -> Column:
    """Events over duration; only an exact 0 s duration is read as 1 s; null with the duration."""
    return events / F.when(duration == 0, F.lit(1.0)).otherwise(duration)


def smoothed_rate(numerator: Column, denominator: Column) -> Column:
    """``numerator / (denominator + 1)``: the funnel rates, never a division by zero."""
    return numerator / (denominator + 1)


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, null when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def floor_at_zero(value: Column) -> Column:
    """Negative values and NaN become 0 (null stays null)."""
    return F.greatest(F.lit(0.0), F.nanvl(value, F.lit(0.0)))


def round_half_even_2(value: Column) -> Column:
    """Two decimals with ties to even on the double ``x * 100`` (0.125 -> 0.12, 1.015 -> 1.01)."""
    return F.rint(value * 100) / 100


def log1p_floor(value: Column) -> Column:
    """``ln(1 + max(0, x))``."""
    return F.log1p(floor_at_zero(value))


def hashed_fold(key: Column, folds: int = 5, seed: int = 42) -> Column:
    """Seeded pseudo-random fold of a key: first 8 hex digits of md5('<seed>:<key>') mod ``folds``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds).cast("int")
