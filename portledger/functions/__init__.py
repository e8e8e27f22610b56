"""Column expressions. All are composed of built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a `Column`, as `pyspark.sql.functions` does."""
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so downstream filters do not re-evaluate it."""
    return explode(array(expr))
