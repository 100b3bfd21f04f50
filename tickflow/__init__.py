"""tickflow: market trade feed analytics on Apache Spark.

The package turns raw market data, as it lands from a trade socket and a
trade topic, into typed trades, per-symbol summaries, bars, quality reports
and streaming jobs.  Every transform is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so one definition serves batch
tables and Structured Streaming alike.

Sub-packages:

``functions``  column expressions (payload decoding, frame routing, time)
``operators``  DataFrame transforms (summaries, bars, sequences, quality)
``sources``    table and stream readers
``sinks``      warehouse and topic writers
``streaming``  long-running Structured Streaming jobs
``plans``      named end-to-end queries taking ``(spark, data_dir)``

Importing the package starts nothing.
"""

__version__ = "0.1.0"
