"""runledger: execution telemetry of Spark applications, computed with Spark.

The library turns lifecycle events, Spark event logs, tagged driver logs and
JSON-lines landing files into typed application, job and stage records, loads
them into insert-only metric tables, and answers monitoring questions over
those tables.  Every operator is a DataFrame -> DataFrame function; I/O lives
in ``runledger.sources`` and the load jobs in ``runledger.plans.loads``.
"""

__all__ = ["schemas"]
