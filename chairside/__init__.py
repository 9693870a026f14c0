"""Set-oriented analytics for an appointment-based salon business on Spark.

Every job takes a ``SparkSession`` and the folder (or ``Tables`` object) that
holds the raw tables, and returns a DataFrame.  Nothing is collected to the
driver; the reports, rule checks and change pipelines are plain DataFrame
plans that Catalyst optimizes and that scale with the tables.
"""

from chairside.sources.tables import Tables, tables

__all__ = ["Tables", "tables"]
