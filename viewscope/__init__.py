"""viewscope: Spark jobs for live-broadcast viewership data.

The package lands polled API responses and extract CSVs, types and
enriches broadcast rows with UTC calendar features and game names,
publishes snapshots, and reports on games, start hours and weekdays.

Layout:

* ``functions``  - Column expressions (time parsing, key cleaning, labels).
* ``sources``    - reading landings and writing/publishing tables.
* ``operators``  - DataFrame-to-DataFrame building blocks.
* ``plans``      - runnable jobs of ``(spark, data_dir)`` over the landing tables.
* ``streaming``  - Structured Streaming jobs over the same landings.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
