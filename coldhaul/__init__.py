"""Sales and fleet-telemetry data platform for a cold-chain carrier, on PySpark."""

__version__ = "0.1.0"
