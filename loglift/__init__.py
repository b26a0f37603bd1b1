"""loglift: raw JSON event logs into flat, date-partitioned tables with Spark.

Table specs (``loglift.plans``) say which events a table keeps, which nested
fields it lifts and how it dates them; the same spec runs as a batch load over
landed files or as a Structured Streaming query over a message topic.  On top
of the loaded tables, ``loglift.reports`` holds the analytics jobs and
``loglift.streaming`` the topic jobs.  Only built-in Spark expressions run in
the hot paths.
"""

__version__ = "0.1.0"
