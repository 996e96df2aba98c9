"""reelrank: a Spark-native recommendation engine for explicit movie ratings.

Every public function maps DataFrames to DataFrames.  Requests (users to
recommend for, ratings to store, names to register) arrive as tables and
answers leave as tables, so one plan serves a whole request log at once.

Subpackages:

* ``sources``   - typed readers, versioned table and model stores, CSV export, landing.
* ``functions`` - column expressions (rating parsing, timestamps, dot products, labels).
* ``operators`` - set-based building blocks (lookups, scoring, top-k, ALS, updates, search).
* ``plans``     - end-to-end jobs (serving the request log, training, start-up, refresh).
* ``streaming`` - Structured Streaming versions of the write and serving jobs.
"""

__version__ = "0.1.0"
