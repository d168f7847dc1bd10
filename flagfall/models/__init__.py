"""Models fitted to trip data: tariffs, durations, thresholds, clusters and the zone network."""
