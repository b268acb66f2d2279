"""Sessions, size limits, shared storage and Arrow batches: what every job stands on."""
