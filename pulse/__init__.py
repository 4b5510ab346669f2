"""pulse: daily audience and engagement reports for a social app, built on Spark.

The library turns raw feed and messenger event tables into daily report tables:
active users, acquisition, cohort retention, weekly user lifecycle, engagement,
content freshness and week-over-week change, plus the text digests and chart
series that publish them.  Every operator is a pure function from DataFrames to
a DataFrame, expressed with built-in Spark SQL functions so that Catalyst can
prune columns, push date filters into the scan and combine aggregates map-side.

Subpackages:

* ``functions``  - column helpers: report windows, weeks, rounding, text.
* ``sources``    - typed table readers, the JDBC reader and the report store.
* ``operators``  - the metrics themselves.
* ``plans``      - digests, chart series and the daily report jobs.
* ``streaming``  - the same metrics kept current over event streams.
"""
