"""Training, tuning, scoring and explanation of default-risk models."""
