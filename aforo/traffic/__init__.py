"""Loading, validating, publishing and analysing road-sensor data."""
