"""Training, persistence, scoring and explainability for the churn, revenue and segmentation models."""
