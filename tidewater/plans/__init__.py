"""User-facing jobs, one module per business area.

Each job is a pure function from DataFrames and parameters to a DataFrame
(``container_throughput(events)``), plus a ``*_job(spark, folder)`` wrapper
that reads the landed tables from ``folder`` and calls it.
"""
