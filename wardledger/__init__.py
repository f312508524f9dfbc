"""Hospital claims analytics on Spark: cleaning, revenue reports and readmission models."""

__version__ = "0.1.0"
