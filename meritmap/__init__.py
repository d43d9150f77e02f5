"""meritmap: ranked, geolocated, map-ready school results on Apache Spark.

The library turns raw yearly school results exports into scored rows, resolves
each school's address (from remembered lookups or from fetched web pages) and
coordinates (from remembered lookups or a gazetteer cascade), and produces
rankings, colour bins, legends, marker layers and coverage reports.

Every operation is a DataFrame-to-DataFrame function so that Catalyst plans a
whole job at once; jobs that write (lookup snapshots, CSV exports, streams)
take their output folders as arguments.
"""

__version__ = "0.1.0"
