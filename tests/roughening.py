"""Helpers that copy the sample tables, either emptied or with injected data quality issues."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from dealcast.sources.tables import SCHEMAS

FIXED_TABLES = ("price_list", "stage_catalog", "stage_aliases")

# Synthetic edge-case values for name columns.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    "Café",
    "Café",
    "café ",
    'say "when", then; stop',
    "back\\slash\\",
    "two\r\nlines",
    "～",
    "\U0001f4bc",
]

_NULLABLE_COLUMNS = {
    "snapshot_lines": SCHEMAS["snapshot_lines"].names[3:],
    "movement_export": SCHEMAS["movement_export"].names[1:],
    "stage_export": SCHEMAS["stage_export"].names,
    "deal_register": SCHEMAS["deal_register"].names[1:],
    "deal_products": ["product", "amount"],
}


def write_empty_copy(source_dir: str, target_dir: str) -> str:
    """Copy the lookup tables in full and write all other tables with no rows."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in FIXED_TABLES else table[:0], f"{target_dir}/{name}.parquet"
        )
    return target_dir


def write_dirty_copy(source_dir: str, target_dir: str) -> str:
    """Write shuffled table copies with nulls, edge-case strings, shifted dates and duplicates."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows, rng = table.to_pylist(), random.Random(name)
        if name not in (*FIXED_TABLES, "inbox_lines", "stage_changes"):
            for row in rows:
                _corrupt_row(row, _NULLABLE_COLUMNS.get(name, []), rng)
        if name not in (*FIXED_TABLES, "inbox_lines", "deal_register"):
            rows += _generate_duplicates(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )
    return target_dir


def _corrupt_row(row: dict, nullable_columns: list[str], rng: random.Random) -> None:
    for column in (
        "customer",
        "account",
        "owner",
        "own_owner",
        "product",
        "product_code",
        "stage",
    ):
        if column in row and rng.random() < 0.02:
            row[column] = rng.choice(EDGE_CASE_STRINGS)
    if "upload_date" in row and rng.random() < 0.01:
        row["upload_date"] -= datetime.timedelta(rng.randint(1, 6))
    if "label" in row and row["label"] == 1 and rng.random() < 0.05:
        row["model_name"] = rng.choice(["winners", "", "odd/name=1_a"])
    for column in nullable_columns:
        if rng.random() < 0.01:
            row[column] = None


def _generate_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Duplicate 5% of the rows, and add skew by repeating one row to about a third of the table."""
    duplicates = rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * (
        len(rows) // 2
    )
    if "row_no" not in rows[0]:
        return duplicates
    return [
        {**row, "row_no": len(rows) + 5000 * n} for n, row in enumerate(duplicates, 1)
    ]
