"""Quote column names that come from the data and may contain dots or backticks."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote ``name`` so Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column called ``name``, treating special characters literally."""
    return col(quote_identifier(name))
