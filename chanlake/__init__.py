"""chanlake: a Spark-native warehouse for posts and photos collected from public messaging channels.

The package turns landed message files, stored photos and object-detector output into a star schema
(channels, dates, messages, detections), checks its data quality and answers reports on top it.
Every operator is a plain function from DataFrames to DataFrames, so Catalyst plans the whole job.

Layout:
    sources/    readers and writers: the JSON message lake, image folders, detection CSV exports, settings
    functions/  column expressions shared by operators (path parsing, tokenizing, rounding rules, dates)
    operators/  DataFrame-to-DataFrame steps (parse, deduplicate, stage, marts, detections, reports, checks)
    plans/      runnable jobs that read a folder of tables and return one result DataFrame
    streaming/  incremental versions of the ingest and report jobs on Structured Streaming
"""

__version__ = "0.1.0"
