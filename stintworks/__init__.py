"""Motor-racing data jobs and strategy analytics on PySpark."""

__version__ = "0.1.0"
