"""paysift: payment-event analytics on Spark.

Validates payment messages, flags fraud by sender velocity and upstream labels,
lands events in a Bronze / Silver / Gold lake and answers reports over it.  Every
operator is a DataFrame -> DataFrame function built from Spark SQL expressions,
so Catalyst plans it and it runs unchanged in batch and, where it says so, on
Structured Streaming.
"""

__version__ = "0.1.0"
