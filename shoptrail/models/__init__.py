"""Models trained on events and sales: predictions, segments, recommendations and anomalies."""
