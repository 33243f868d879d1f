"""trendscope: trending-topic analytics on Apache Spark.

Hourly rankings of trending topics per place, as (trend, place, date, hour,
rank, tweet volume) rows and as raw polls of a trends service, analysed with
lazy PySpark DataFrame functions:

* :mod:`trendscope.functions` - column expressions (lenient integers, calendar
  hours, case-insensitive matching);
* :mod:`trendscope.sources` - CSV and Parquet input and output, shared scratch
  storage, published catalog tables;
* :mod:`trendscope.operators` - ingest, the trend reports, analytics,
  approximate summaries, graphs, polls, places, watchlists and models;
* :mod:`trendscope.streaming` - Structured Streaming jobs over landing files
  and polls;
* :mod:`trendscope.plans` - queries over a warehouse folder and the
  command-line jobs.
"""
