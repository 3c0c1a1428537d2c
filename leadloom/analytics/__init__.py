"""Executive reporting, anomaly monitoring and the prompt assistant."""
