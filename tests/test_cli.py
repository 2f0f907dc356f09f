"""End-to-end tests for the command-line interface."""

import pandas as pd
import pytest

from dealcast import cli
from dealcast.jobs import JOBS
from tests.building import collect_tuples

# Two minimal synthetic exports.
MOVEMENTS = """\
DT Date;OP Opportunity;Industry;Region N;Account;CA Campaign;Customer Type;OWN Owner;\
Product Code;Price;Quantity;Value;Estimated Close Month (Step 1);Created on;Remark
10.01.2019;A;Mining;North;Example Works;Fair;New Business;Seller;P-2;1.5;2;3;31.1.2019;1.1.2019;
03.01.2019;A;Mining;South;Example Works;Fair;New Business;Seller;P-2;1.5;2;3;31.1.2019;1.1.2019;
someday;A;Mining;North;Example Works;Fair;New Business;Seller;P-2;1.5;2;3;31.1.2019;1.1.2019;
"""
STAGES = """\
SG Stage;DT Date;OP Opportunity
7. Closing;03.01.2019;A
Closed Won;10.01.2019;A
"""

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exports(tmp_path):
    paths = tmp_path / "movements.csv", tmp_path / "stages.csv"
    for path, text in zip(paths, (MOVEMENTS, STAGES)):
        path.write_text(text)
    return [str(path) for path in paths]


def test_list_prints_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_missing_column_fails_with_error_message(exports, folder, capsys):
    command = [
        "clean",
        "--movements",
        exports[0],
        "--stages",
        exports[0],
        "--output",
        folder.root,
    ]
    assert cli.main(command) == 1
    assert "missing columns SG Stage" in capsys.readouterr().err


def test_ingest_writes_valid_rows(spark, exports, folder):
    command = [
        "ingest",
        "--files",
        exports[0],
        "--layout",
        "movements",
        "--output",
        folder.root,
    ]
    assert cli.main(command) == 0
    assert collect_tuples(spark.read.parquet(folder.path("typed_rows")), "line_no") == [
        (2,),
        (3,),
    ]


def test_experiment_accepts_csv_written_by_pandas(spark, small_data, tmp_path, folder):
    lines_pdf = pd.read_parquet(
        f"{small_data}/snapshot_lines.parquet", dtype_backend="pyarrow"
    )
    lines_pdf.drop(columns="row_no").rename(columns=str.title).to_csv(
        tmp_path / "lines.csv"
    )
    command = [
        "experiment",
        "--export",
        str(tmp_path / "lines.csv"),
        "--output",
        folder.root,
    ]
    assert cli.main(command) == 0
    assert spark.read.parquet(folder.path("export/winners")).count() == 6


def test_experiment_requires_input_data(folder):
    with pytest.raises(SystemExit):
        cli.main(["experiment", "--output", folder.root])
