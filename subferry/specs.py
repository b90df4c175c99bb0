"""SQL specifications of each job's expected output, used to validate the Spark jobs with DuckDB.

Each package keeps one file per job in its ``sql`` folder. The queries read source tables through views
of the same names and return timezone-naive UTC timestamps. A ``{{name}}`` placeholder includes the
contents of another SQL file.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_template(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the SQL it references."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_specification(match[1]), sql
    ).strip()


def has_specification(name: str) -> bool:
    """Return whether a job has a SQL specification. Jobs using estimates, learned scores or random salts do not."""
    return name in _SQL_FILES


def load_specification(name: str) -> str:
    """Load a job's SQL specification with all placeholders expanded."""
    return expand_template(_SQL_FILES[name].read_text(encoding="utf-8"))
