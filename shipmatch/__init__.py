"""Match open marketplace orders to carrier parcels, confirm the shipments and audit the responses, on Spark."""

__version__ = "0.1.0"
