"""Streaming jobs that keep a target folder up to date as files arrive from the legacy system.

Each entry point takes a ``FileStreamSource`` and a ``Target`` and returns the started query. Each
micro-batch publishes one release. Rows can arrive arbitrarily late, so a watermark cannot bound the
state store. Per-account state is instead kept in target tables and committed with the job's output.
Those tables are sorted by key, so each batch reads only the key ranges it needs.
"""
