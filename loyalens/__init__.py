"""Customer analytics on Apache Spark: churn prediction, revenue forecasting and A/B test analysis."""

__version__ = "0.1.0"
