"""Click-through rates and other ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, sqrt, try_divide


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def safe_ctr(
    clicks: Column | str = "click", impressions: Column | str = "impression"
) -> Column:
    """Return clicks per impression (not capped at 1), or 0 if there are no impressions."""
    return safe_divide(clicks, impressions)


def capped_clicks() -> Column:
    """Cap clicks at impressions for use as binomial successes, since logs can have excess clicks."""
    return least("click", "impression")


def wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval, without continuity correction."""
    margin = z * sqrt(successes * ((trials - successes) / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))
