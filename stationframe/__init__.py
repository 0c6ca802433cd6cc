"""stationframe: daily, model-ready feature tables from raw weather-station feeds, on Spark.

Modules:

* :mod:`stationframe.functions` – native column expressions (text reading,
  time parsing, bands, compass sectors, season, lunar phase).
* :mod:`stationframe.operators` – reusable DataFrame operators (daily
  reductions, station-range bands, next-day labels, alignment, quality).
* :mod:`stationframe.sources` – feed loading, delimited text and published
  partitions, workbook ingestion.
* :mod:`stationframe.plans` – the per-feed and feature-table jobs.
* :mod:`stationframe.streaming` – streaming and incremental maintenance.
* :mod:`stationframe.jobs` – every job as ``fn(spark, data_dir)``.
"""

__version__ = "0.1.0"
