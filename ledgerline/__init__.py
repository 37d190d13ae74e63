"""Purchase change feeds, SCD Type 2 history and revenue reporting on Spark."""

__version__ = "0.1.0"
