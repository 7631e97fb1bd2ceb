"""Reference SQL for cross-checking job results with DuckDB on small datasets.

A job's query lives in ``sql/<job name>.sql`` in the job's package. It reads the raw tables as views
with the same names, and may use the models defined in ``plans/sql/star_schema.sql``. It is written
for clarity, without regard to skew or scale, and shares no logic with the job.
"""

from collections.abc import Callable
from importlib import resources


def get_crosscheck_sql(job: Callable) -> str | None:
    """Return a job's complete reference query, or None if the job has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    query_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    if not query_file.is_file():
        return None
    models_file = resources.files("starledger.plans") / "sql" / "star_schema.sql"
    return f"{models_file.read_text()}\nSELECT * FROM (\n{query_file.read_text()})"
