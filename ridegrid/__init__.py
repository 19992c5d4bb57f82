"""ridegrid: ridership analytics and demand forecasting as Spark DataFrame jobs.

The package cleans raw bus, rail and flight feeds, conforms them to one trip
table, builds a star schema and answers OLAP questions on it, derives
time-series features, clusters routes, flags unusual trips, trains and applies
demand regressors and turns predicted riders into fleet plans.

Sub-packages:

* ``sources``    - reading raw feeds (Parquet, CSV, zipped CSV) and writing stage tables
* ``functions``  - column expressions: text, parsing, calendar, statistics
* ``operators``  - DataFrame -> DataFrame jobs, one module per subject area
* ``plans``      - end-to-end jobs that chain operators over a folder of raw feeds
* ``streaming``  - Structured Streaming ingestion of the bus landing feed
"""

__version__ = "0.1.0"
