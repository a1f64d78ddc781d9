"""starforge: turn stored web listings into a validated star-schema warehouse on Spark.

The library is a set of DataFrame operators (``functions``, ``operators``), table
sources and sinks (``sources``), composite batch jobs (``plans``) and their
Structured Streaming counterparts (``streaming``).  The market-watch warehouse in
``starforge.schema`` is one configuration of the generic operators.
"""

__version__ = "0.1.0"
