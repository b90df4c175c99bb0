"""Column expressions for the legacy system's free-text fields.

All expressions use built-in Spark functions, never raise on malformed input, and return the same
result regardless of the session time zone or ANSI mode.
"""
