"""Event and text analytics on Spark DataFrames and Structured Streaming.

Subpackages:
  functions  column expressions (word rule, record parsing, byte decoding, rendering)
  sources    readers for tables, text files and message-log records
  sinks      writers for delimited files, text lines, load batches and topics
  operators  DataFrame -> DataFrame operators (windows, ranking, sequences, timers, running totals)
  streaming  Structured Streaming jobs (watched folders, resumable counts, idempotent sinks)
  plans      named jobs that read a folder of tables and return a result DataFrame
"""

__version__ = "0.1.0"
