"""geomart: a Spark-native warehouse for territorial hierarchies and population series.

The package turns paged JSON responses of a statistics API into flat landing
tables behind a quality gate, loads them as raw tables, models them as a
snowflake of seven territorial dimensions plus a yearly population fact,
checks the declared constraints and runs the population and territory reports.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
