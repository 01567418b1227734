"""ordertide: order change-data-capture analytics on Spark.

The package turns order documents, their change feed and the event topic into a
line-item fact table, loads that table incrementally into a warehouse and
answers per-user, per-batch, load and log questions over it.  Every job is a
DataFrame plan, shared by batch runs and Structured Streaming.

Layout:
  functions/  column expressions (JSON, time, money, text)
  sources/    readers and writers at the edges (tables, folders, topic)
  operators/  DataFrame -> DataFrame transforms
  plans/      named jobs over a folder of tables
  streaming/  Structured Streaming jobs with durable checkpoints
"""

__version__ = "0.1.0"
