"""Runnable jobs of ``(spark, data_dir, **options)`` over the landed tables.

``games``, ``hours`` and ``week`` hold the reports; ``dimension`` the games
dimension; ``etl`` landing, loading and publishing; ``history`` per-poll
broadcast history; ``insights`` audience analyses; ``quality`` checks and
quarantine; ``streams`` the streaming jobs.  A job's DuckDB reference SQL,
where it has one, sits beside these modules as ``<job>.sql``.
"""
