"""Lists and maps as constants of a query."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, sql_type: str) -> Column:
    """One literal for a whole list or map. ``lit`` would make a call to the JVM and an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)
