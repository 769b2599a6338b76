"""Column expressions that derive behavioural scores and tags from activity counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engagement is a weighted sum of frequency and breadth, each normalised by its value for a fully engaged customer.
FREQUENCY_WEIGHT = 0.65
BREADTH_WEIGHT = 0.35
FREQUENCY_CAP = 15
BREADTH_CAP = 4

# Lifecycle tag thresholds.
NEW_TENURE_THRESHOLD_DAYS = 180
ENGAGED_SCORE_THRESHOLD = 0.65


def usage_trend(this_week: Column, last_week: Column) -> Column:
    """Return the relative week-over-week change in event count. The denominator is 1 if last week had no events."""
    return (this_week - last_week) / F.greatest(last_week, F.lit(1))


def engagement_score(frequency: Column, breadth: Column) -> Column:
    """Return a score from 0 to 1. Only the total is capped, so heavy use of a single feature can score 1."""
    weighted_sum = (
        FREQUENCY_WEIGHT * frequency / FREQUENCY_CAP
        + BREADTH_WEIGHT * breadth / BREADTH_CAP
    )
    return F.when(weighted_sum > 1, 1.0).otherwise(weighted_sum)


def lifecycle_tag(tenure_days: Column, engagement: Column) -> Column:
    """Tag a customer as ``new``, ``engaged`` or ``established``. Null and NaN values fail both threshold checks."""
    return (
        F.when(tenure_days < NEW_TENURE_THRESHOLD_DAYS, "new")
        .when((engagement > ENGAGED_SCORE_THRESHOLD) & ~F.isnan(engagement), "engaged")
        .otherwise("established")
    )
