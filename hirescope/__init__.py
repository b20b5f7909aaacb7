"""hirescope: job-posting ETL and skill-demand analytics on Apache Spark.

The library turns landed job-board responses and JSONL feeds into a posting
store (raw versions, deduplicated jobs, skill pairs, ingest-run events) and
answers market questions over it: KPIs, skill rankings, board comparisons,
trends over ingest time, faceted search and audits of each ingest run.

Every operator is a function from DataFrames to DataFrames; the jobs in
``hirescope.plans`` bind them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
