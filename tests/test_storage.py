import random
from decimal import Decimal
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from recordsync.sources.csv_files import MALFORMED_COLUMN, read_csv, write_csv
from recordsync.sources.storage import Folder, scratch_folder
from recordsync.sources.table import Table
from tests.helpers import collect_multiset, make_df, collect_tuples, utc


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_folder(spark, "x")
    second_path = scratch_folder(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "x")


def test_state_files_are_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path / "with space")
    assert folder.read_json("state.json") is None and folder.names() == []
    folder.create_json("state.json", {"é": 1})
    with pytest.raises(FileExistsError):
        folder.create_json("state.json", {"é": 2})
    assert folder.read_json("state.json") == {"é": 1}


def test_replace_and_append(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), mark="first", kept=1)
    snapshot_df = table.read()
    assert collect_tuples(table.append(spark.range(5, 6), mark="second")) == [(5,)]
    table.replace(table.read().select((col("id") + 1).alias("id")))
    assert sorted(collect_tuples(table.read())) == [(1,), (2,), (6,)]
    assert sorted(collect_tuples(snapshot_df)) == [(0,), (1,)]
    assert table.notes() == {"mark": "second", "kept": 1}
    assert [Path(path).name for path in table.superseded_paths()] == [
        "000000001",
        "000000002",
    ]


def test_failed_write_preserves_existing_data_and_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not the table's")
    table = Table(spark, tmp_path)
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("lost")).alias("id")
            )
        )
    table.write(spark.range(7))
    assert collect_tuples(table.read()) == [(0,)]
    table.append(spark.range(3, 4))
    assert (
        sorted(collect_tuples(table.read())) == [(0,), (3,)] and unrelated_file.exists()
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " ",
        '""',
        "\\N",
        "null",
        "a\r\nb",
        "\r",
        "\n",
        "#first",
        "x" * 32_000,
        "😀",
    ]
    texts += [
        "".join(rng.choices(" \",\n\r\t\\#é'a", k=rng.randint(1, 6)))
        for _ in range(500)
    ]
    schema = (
        "first string, row_id bigint, amount decimal(18,2), at timestamp, last string"
    )
    timestamp = utc("2021-03-14T02:20:00.000001")
    df = make_df(
        spark,
        [(text, i, Decimal("-0.10"), timestamp, text) for i, text in enumerate(texts)],
        schema,
    )
    write_csv(df, f"{tmp_path}/delivery")
    assert collect_multiset(
        read_csv(spark, f"{tmp_path}/delivery", schema)
    ) == collect_multiset(df.withColumn(MALFORMED_COLUMN, lit(None)))


def test_read_csv_preserves_malformed_rows(spark, tmp_path):
    # Synthetic input with deliberately malformed lines.
    (tmp_path / "rows.csv").write_bytes(
        b"row_id,name\r\n1,fine\r\ntwo,bad number\r\n3,too,many\r\n"
    )
    rows = collect_tuples(
        read_csv(spark, str(tmp_path), "row_id bigint, name string", line_end="\r\n")
    )
    assert [malformed is not None for *_, malformed in rows] == [
        False,
        True,
        True,
    ] and rows[0][:2] == (1, "fine")
