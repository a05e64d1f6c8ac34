"""Default reporting dates and anomaly model parameters for jobs."""

DEFAULT_AS_OF = "2025-05-20"
LAST_FULL_MONTH = "2025-04"

# Centroids of the production anomaly model, for cluster IDs 1, 2 and 3.
ANOMALY_CENTERS = (-170.0, 20.0, 310.0)
