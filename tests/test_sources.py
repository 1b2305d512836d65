from __future__ import annotations

import logging
import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dunlake.concurrency import map_concurrently
from dunlake.sources.parquet import TableAudit, overwrite_with_audit, read_table
from dunlake.sources.portfolio import CsvExtracts, ParquetExtracts, open_portfolio
from dunlake.sources.raw_csv import (
    UnreadableCsvError,
    find_raw_files,
    profile_csv,
    read_raw_csv,
)
from dunlake.sources.records import from_records
from dunlake.sources.scratch import Workspace, new_scratch_path, get_scratch_root
from dunlake.sources.typed_csv import read_typed_csv
from dunlake.tables import PAGOS
from tests.support import assert_rows_equal, write_files


def test_typed_csv_keeps_every_record_and_nulls_only_malformed_fields(
    spark, tmp_path, either_mode
):
    # Synthetic malformed CSV lines.
    lines = [
        "a,b,c",
        '007,"2",3, 9.5 , 2024 ',
        "",
        " \t",
        '7.0, 2,s/n,"9,50",""',
        "1,2",
        "1,2,3,4,5,6",
        "a,b,c",
    ]
    write_files(
        tmp_path,
        {"pagos.csv": "\ufeff" + "\r\n".join([*lines, "#1,2", '1,2,3,4,"x\\"'])},
    )

    assert_rows_equal(
        read_typed_csv(spark, f"{tmp_path}/pagos.csv", PAGOS),
        [
            (7, 2, 3, 9.5, " 2024 "),
            (None, None, None, None, None),
            (1, 2, None, None, None),
            (1, 2, 3, 4.0, "5"),
            (None, None, None, None, None),
            (None, 2, None, None, None),
            (1, 2, 3, 4.0, "x\\"),
        ],
    )


@pytest.mark.parametrize(
    "read",
    [read_table, profile_csv, lambda spark, path: read_typed_csv(spark, path, PAGOS)],
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, f"{tmp_path}/nowhere")


def test_find_raw_files_matches_by_extension_only(spark, tmp_path):
    included = [
        "a.csv",
        "b.csv.csv",
        "big.csv/part-0",
        "big.csv/part-1",
        "big.csv/_SUCCESS",
    ]
    ignored = ["C.CSV", "d.csv.bak", "old/e.csv", "old.csv/f.csv"]
    write_files(
        tmp_path, dict.fromkeys(included + ignored, "x\n") | {"nothing.csv": ""}
    )

    expected = [
        (name, f"{tmp_path}/{name}.csv") for name in ("a", "b.csv", "big", "nothing")
    ]
    assert find_raw_files(spark, str(tmp_path)) == expected


def test_raw_csv_preserves_column_names_and_infers_schema_from_all_rows(
    spark, tmp_path, either_mode
):
    header = ' ID ,"Monto, S/",Fec. Venc.,Activo,Nota'
    lines = [
        header,
        *["007,1,2024-01-31,True,NA"] * 2000,
        '#N/A,2.5,,false,"dijo ""no"""',
        " 8 ",
    ]
    write_files(tmp_path, {"metas [2025].csv": "\n".join(lines)})

    df = read_raw_csv(spark, f"{tmp_path}/metas [2025].csv")

    assert df.columns == [" ID ", "Monto, S/", "Fec. Venc.", "Activo", "Nota"]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "boolean",
        "string",
    ]
    assert_rows_equal(
        df.distinct(),
        [
            (7, 1.0, "2024-01-31", True, None),
            (None, 2.5, None, False, 'dijo "no"'),
            (8, None, None, None, None),
        ],
    )


def test_raw_csv_supports_multiline_option(spark, tmp_path):
    write_files(tmp_path, {"notes.csv": 'id,note\n1,"two\nlines"\n'})
    assert_rows_equal(
        read_raw_csv(spark, f"{tmp_path}/notes.csv", multiLine=True),
        [(1, "two\nlines")],
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [("t.csv", "a,b\n1,2,3"), ("t.csv", "a,b\n1,2,"), ("_t.csv", "a,b\n1,2")],
)
def test_raw_csv_raises_instead_of_dropping_data(spark, tmp_path, name, text):
    write_files(tmp_path, {name: text})
    with pytest.raises(UnreadableCsvError, match=name):
        profile_csv(spark, f"{tmp_path}/{name}")


def test_overwrite_with_audit_warns_on_null_keys_and_replaces_table(
    spark, tmp_path, caplog
):
    df = from_records(
        spark,
        [(1, None, 2.0), (None, None, 0.5), (3, 4, None)],
        "a long, b long, amount double",
    )
    path = f"{tmp_path}/table"

    with caplog.at_level(logging.WARNING):
        audit = overwrite_with_audit(df, path, ["a", "b", "absent"], "amount")

    assert audit == TableAudit(3, 3, {"a": 1, "b": 2}, 2, 2.5)
    assert "2 rows with a null b" in caplog.text
    assert overwrite_with_audit(df.limit(0), path, ["a"], "amount") == TableAudit(
        0, 3, {"a": 0}, 0, None
    )
    assert read_table(spark, path).count() == 0


def test_open_portfolio_detects_source_type_from_layout(spark, lake_root, empty):
    assert type(open_portfolio(spark, lake_root)) is CsvExtracts
    assert type(open_portfolio(spark, empty)) is ParquetExtracts


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "a").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_workspace_deletes_superseded_tables_and_cleans_up_on_exit(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with Workspace(spark) as workspace:
        first_df = workspace.table(spark.range(3))
        second_df = workspace.table(first_df.filter("id > 0"), superseding=first_df)
        assert not get_table_dir(first_df).exists()
        assert second_df.count() == 2
    assert not get_table_dir(second_df).parent.exists()


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(fake_session)


def test_map_concurrently_preserves_order_and_awaits_running_jobs_on_failure(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )

    started, results = threading.Event(), []

    def run_job(name):
        if name == "failing":
            started.wait()
            raise KeyError(name)
        started.set()
        results.append(spark.range(5).count())

    with pytest.raises(KeyError):
        map_concurrently(spark, run_job, ["failing", "slow"])
    assert results == [5]
