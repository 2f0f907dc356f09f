"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

DEAL_KEY = "opportunity_name"

_TEXT = StringType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT, _LONG = IntegerType(), LongType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SNAPSHOT_LINES = _table(
    row_no=_LONG,
    upload_date=_DATE,
    opportunity_name=_TEXT,
    industry=_TEXT,
    region=_TEXT,
    customer=_TEXT,
    campaign=_TEXT,
    customer_type=_TEXT,
    owner=_TEXT,
    stage=_TEXT,
    product=_TEXT,
    price=_DOUBLE,
    amount=_LONG,
    volume=_DOUBLE,
    expected_closing=_INT,
    created=_DATE,
    last_stage=_TEXT,
)
MOVEMENT_EXPORT = _table(
    row_no=_LONG,
    dt_date=_TEXT,
    op_opportunity=_TEXT,
    industry=_TEXT,
    region_n=_TEXT,
    account=_TEXT,
    ca_campaign=_TEXT,
    customer_type=_TEXT,
    own_owner=_TEXT,
    product_code=_TEXT,
    price=_DOUBLE,
    quantity=_LONG,
    line_value=_DOUBLE,
    estimated_close=_TEXT,
    created_on=_TEXT,
)
STAGE_EXPORT = _table(op_opportunity=_TEXT, dt_date=_TEXT, sg_stage=_TEXT)
INBOX_LINES = _table(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)
DEAL_REGISTER = _table(
    opportunity_name=_TEXT,
    customer=_TEXT,
    region=_TEXT,
    industry=_TEXT,
    customer_type=_TEXT,
    owner=_TEXT,
    campaign=_TEXT,
    stage=_TEXT,
    created=_DATE,
)
DEAL_PRODUCTS = _table(opportunity_name=_TEXT, product=_TEXT, amount=_LONG)
STAGE_CHANGES = _table(
    change_id=_LONG,
    opportunity_name=_TEXT,
    stage=_TEXT,
    changed_on=_DATE,
    logged_at=TimestampType(),
)
FORECAST_LOG = _table(
    model_name=_TEXT,
    opportunity_name=_TEXT,
    upload_date=_DATE,
    stage=_TEXT,
    expected_closing=_INT,
    volume=_DOUBLE,
    label=_INT,
    time_diff_to_close=_INT,
    win_probability=_DOUBLE,
    raw_days=_DOUBLE,
)
WON_DEALS = _table(opportunity_name=_TEXT, upload_date=_DATE, volume=_DOUBLE)
PRICE_LIST = _table(product=_TEXT, price=_DOUBLE)
STAGE_CATALOG = _table(stage=_TEXT, stage_probability=_DOUBLE, default_days=_INT)
STAGE_ALIASES = _table(raw_label=_TEXT, stage=_TEXT)

# Source types that may be cast to each declared type, such as decimal amounts to double.
_COMPATIBLE_TYPES = {
    _INT: IntegralType,
    _LONG: IntegralType,
    _DOUBLE: NumericType,
    TimestampType(): TimestampNTZType,
}


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate ``df`` against ``schema`` by column name and cast compatible types.

    Extra columns pass through. Raises a single ``SchemaError`` listing ``source`` and all errors.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in schema:
        actual = actual_types.get(field.name)
        if actual == field.dataType:
            continue
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif isinstance(actual, _COMPATIBLE_TYPES.get(field.dataType, ())):
            casts[field.name] = col(field.name).cast(field.dataType)
        else:
            expected = field.dataType.simpleString()
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df
