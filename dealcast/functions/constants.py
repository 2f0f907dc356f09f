"""Embed small lookup data in a query plan as literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested list or dict to a literal of the SQL type ``data_type``.

    ``lit`` builds one expression per element; this builds a single one that Spark constant-folds.
    """
    return from_json(lit(json.dumps(value)), data_type)
