"""Usage analytics for a school homework platform, on Spark.

From the platform's tables of users, schools, classes, assignments and submissions, the library
computes a per-school adoption report, a per-teacher-and-class homework report, a nightly table
of graded work per student, and the metrics, audits and trends around them.
"""

from classlens.functions.timerange import DayRange
from classlens.sources.tables import Tables, load_tables

__all__ = ["DayRange", "Tables", "load_tables"]
