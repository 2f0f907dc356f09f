"""Revenue forecasting from weekly CRM snapshots, on Apache Spark."""

__version__ = "0.1.0"
