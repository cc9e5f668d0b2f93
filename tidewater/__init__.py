"""tidewater: event analytics for port, cargo, payment, retail and flight streams on Spark.

Every job is a function from DataFrames (batch or streaming) to a DataFrame.
Building blocks live in ``operators`` (windows, keyed scans, joins, sequence
state, data quality), ``functions`` (column expressions), ``sources``
(table and topic readers, JSON decoding), ``streaming`` (sinks, upserts and
stateful processors) and ``plans`` (the user-facing jobs, one module per
business area).
"""

__version__ = "0.1.0"
