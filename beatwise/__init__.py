"""beatwise: Spark-native analytics for dated incident records.

The package turns raw victim-level incident records into clean typed
tables, audits their quality, builds gap-free entity-by-month panels,
finds emerging hotspots, assigns risk tiers, derives lag and trailing
window features, and fits and evaluates a logistic model that predicts
meaningful month-to-month increases.  Everything is expressed with the
DataFrame API so Catalyst plans the work and Spark distributes it.

Layout:

* ``sources``   -- table readers, CSV scans, feed line parsing, table stores
* ``functions`` -- column expressions (text cleaning, dates, labels)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- end-to-end jobs, one per published query
* ``streaming`` -- Structured Streaming jobs over arriving files
"""

__version__ = "0.1.0"
