"""Run user-supplied Spark SQL against the named views."""

import re
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from portledger.functions.times import timestamp_literal
from portledger.plans.views.catalog import ViewCatalog


def load_sql_text(sql_or_path: str) -> str:
    """Read `sql_or_path` as a local file if it ends in `.sql`; otherwise return it unchanged."""
    trimmed = sql_or_path.strip()
    return (
        Path(trimmed).read_text(encoding="utf-8")
        if trimmed.lower().endswith(".sql")
        else sql_or_path
    )


def run_sql(
    catalog: ViewCatalog,
    sql_or_path: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement and lowercase the result's column names. `:name` parameters are bound, never interpolated.

    Any view can be queried. Opening a table triggers a file listing, so only views referenced in the statement or a
    parameter value are registered. If none is referenced, as in `SHOW VIEWS`, all views are registered.
    """
    sql, parameters = load_sql_text(sql_or_path), parameters or {}
    tokens = set(
        re.findall(r"\w+", " ".join([sql, *map(str, parameters.values())]).lower())
    )
    catalog.register(
        [name for name in catalog.names() if name.lower() in tokens] or None
    )
    sql_args = {
        name: timestamp_literal(value) if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    result_df = catalog.spark.sql(sql, args=sql_args)
    return result_df.toDF(*[name.lower() for name in result_df.columns])
