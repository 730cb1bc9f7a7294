"""Models trained on the features: a label classifier and an anomaly detector for corrupted rows."""
