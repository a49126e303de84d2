"""seismolake: seismic events joined with hourly weather, as Spark DataFrame jobs.

The library ingests GeoJSON earthquake feeds, attaches the nearest hourly
weather reading to each event, joins events and stored weather records on
rounded location and date, checks data quality, publishes a date-partitioned
gold table and answers the dashboard questions over it.

Layout:

* ``functions``  column expressions (time, geography, JSON, arrays)
* ``sources``    readers and writers: landed tables, tolerant line parsing,
                 weather record store, feed documents, files and catalog
* ``operators``  DataFrame -> DataFrame steps: event and weather preparation,
                 joins, quality checks and analytical queries
* ``plans``      whole jobs: ingest, enrich, transform, publish, workflows
* ``streaming``  Structured Streaming versions of delivery, enrichment and
                 the daily magnitude panel
* ``queries``    every named query over a folder of landed tables
"""

__version__ = "0.1.0"
