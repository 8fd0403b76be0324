"""railstar: turns landed railway timetable feeds into a reporting star schema
on Spark, from nested documents through raw and typed layers to dimensions,
a fact table and report aggregates."""

__version__ = "0.1.0"
