"""churnkit: churn analytics for activity logs of a music streaming service, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), composed jobs over a
folder of tables (``plans``) and Structured Streaming jobs over a landing feed
(``streaming``).  Everything runs as Spark plans; nothing collects event rows to the
driver.
"""

__version__ = "0.5.0"
