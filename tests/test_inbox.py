"""Tests for inbox file ingestion, with a reference parser based on Python's CSV reader."""

import csv
import datetime
import re

import pyarrow.parquet as pq
import pytest
from dealcast.schema import INBOX_LINES
from dealcast.sources.inbox import read_lines
from tests.building import override_settings, table, collect_tuples

DATE_FORMATS = {
    ";": (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
    ",": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
}

# Synthetic files with deliberately malformed content.
MALFORMED_FILES = {
    "reordered": [
        'Quantity;Unknown;"OP Opportunity";DT Date;Price',
        '3;x;"say ""a;b""";5.3.2019;1.5',
        ';;"";;',
        "",
        "3;x; back\\slash\\ ;05.03.2019;1e2",
        '3;x;5" by 7";5.3.2019;2',
        "3;x;A;5.3.2019",
        "3;x;A;5.3.2019;1;",
        "3.0;x;A;5.3.2019;1",
        "3;x;A;31.2.2019;1",
        "3;x;A;5.3.2019;1,5",
        'Quantity;Unknown;"OP Opportunity";DT Date;Price',
        " ",
    ],
    "wrong case": ["quantity", "many"],
    "only a header": ["Quantity"],
}


def reference_parse_value(text, field, layout):
    if text in (None, "", *layout.null_words):
        return None
    dtype = "date" if field.name in layout.dates else field.dataType.simpleString()
    if dtype == "string":
        return text
    date_pattern, date_format = DATE_FORMATS[layout.separator]
    if not re.fullmatch(date_pattern if dtype == "date" else r"[-+.\deE]+", text):
        raise ValueError(text)
    if dtype == "date":
        return datetime.datetime.strptime(text, date_format).date()
    return float(text) if dtype == "double" else int(text)


def reference_parse_lines(lines, layout):
    def split_fields(text):
        return next(csv.reader([text], delimiter=layout.separator))

    columns = [field for field in layout.schema if field.name != "row_no"]
    normalize_case = str.lower if layout.ignore_case else str
    headers = {
        file_name: split_fields(normalize_case(text))
        for file_name, line_no, text in lines
        if line_no == 1
    }
    for file_name, line_no, text in lines:
        if line_no == 1 or not text or file_name not in headers:
            continue
        status = "bad_shape"
        values = [None] * len(columns)
        if len(split_fields(text)) == len(headers[file_name]):
            raw_values = dict(zip(headers[file_name], split_fields(text)))
            try:
                values = [
                    reference_parse_value(
                        raw_values.get(layout.header(c.name)), c, layout
                    )
                    for c in columns
                ]
                status = "ok"
            except ValueError:
                status = "bad_value"
        yield (file_name, status, *values)


@pytest.mark.usefixtures("many_partitions")
def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 9 else "" for n in range(300)],
        "short.csv": ["x"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = collect_tuples(read_lines(spark, str(tmp_path)))
    assert actual == [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
