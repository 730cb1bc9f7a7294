"""Read-only reports on the event topic, feature stores, labels and lookup traffic."""
