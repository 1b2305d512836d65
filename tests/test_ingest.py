from __future__ import annotations

import logging

import pytest

from dunlake.lake import Lake
from dunlake.operators.cleaning import clean_to_silver, clean_generic
from dunlake.plans.generic import deduplicate_bronze, ingest_and_deduplicate
from dunlake.plans.ingest import ingest_raw_folder
from dunlake.sources.parquet import read_table
from dunlake.sources.raw_csv import UnreadableCsvError
from dunlake.sources.records import from_records
from dunlake.tables import PRODUCTOS
from tests.support import assert_rows_equal, write_files

RAW_FILES = {
    "pagos.csv": "Payment_ID, Monto S/. ,Fecha Pago\n1,5.0,ayer\n1,5.00,ayer\n1,5,Ayer\nNA,2\n\n,2,\n",
    "metas [2025].csv": "Equipo\nLegal\n",
    "castigos.csv": "debt_id,Motivo\n\n",
    "vacío.csv": "",
    "leeme.txt": "no es un extracto",
}


@pytest.fixture
def raw_folder(tmp_path) -> str:
    return write_files(tmp_path / "raw", RAW_FILES)


def test_ingestion_stores_raw_data_and_skips_empty_files(
    spark, tmp_path, raw_folder, caplog
):
    lake = Lake(f"{tmp_path}/lake")
    ingest_raw_folder(spark, raw_folder, lake.root)
    with caplog.at_level(logging.WARNING):
        manifest = ingest_raw_folder(spark, raw_folder, lake.root)

    assert_rows_equal(
        manifest,
        [
            ("pagos", "written", 5, 3, 4),
            ("metas [2025]", "written", 1, 1, 0),
            ("castigos", "skipped_empty", 0, 2, 0),
            ("vacío", "skipped_empty", 0, 0, 0),
        ],
    )
    assert sorted(path.name for path in (tmp_path / "lake/bronze").iterdir()) == [
        "metas [2025]",
        "pagos",
    ]
    assert read_table(spark, lake.bronze("pagos")).columns == [
        "Payment_ID",
        " Monto S/. ",
        "Fecha Pago",
    ]
    assert read_table(spark, lake.bronze("pagos")).count() == 5
    assert_rows_equal(read_table(spark, lake.bronze("metas [2025]")), [("Legal",)])
    assert "castigos.csv" in caplog.text


def test_missing_raw_folder_is_logged_and_nothing_is_written(spark, tmp_path, caplog):
    assert (
        ingest_raw_folder(spark, f"{tmp_path}/nowhere", f"{tmp_path}/lake").count() == 0
    )
    assert "nowhere" in caplog.text
    assert not (tmp_path / "lake").exists()


def test_missing_raw_folder_does_not_rebuild_silver_from_stale_bronze(
    spark, tmp_path, raw_folder
):
    ingest_raw_folder(spark, raw_folder, f"{tmp_path}/lake")
    assert (
        ingest_and_deduplicate(
            spark, f"{tmp_path}/nowhere", f"{tmp_path}/lake", ["pagos"]
        ).count()
        == 0
    )
    assert not (tmp_path / "lake/silver").exists()


# These malformed CSV files are synthetic test data.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("a,b\n1,2,3\n", "more cells"),
        ('a,b\n1,"open\n2,x\n', "never closed"),
        ('a,b\n1,"open\n2,"again\n', "not closed"),
        ("Monto,monto,,id\n1,2,3,4\n", "'Monto', 'monto', ''"),
    ],
)
def test_unreadable_csv_raises_and_nothing_is_written(
    spark, tmp_path, raw_folder, caplog, text, complaint
):
    write_files(tmp_path / "raw", {"roto.csv": text})
    with pytest.raises(UnreadableCsvError, match=complaint):
        ingest_and_deduplicate(spark, raw_folder, f"{tmp_path}/lake", ["pagos"])
    assert "roto.csv" in caplog.text
    assert not (tmp_path / "lake").exists()


def test_ingestion_reads_hidden_files_and_preserves_quoted_newlines(spark, tmp_path):
    text = 'id,lugar,n\n1,"Av. Sol\n\n ""Lima"", \\",5\n \t\n\n2,"NA"\n3,"a\n",\n'
    lake = Lake(f"{tmp_path}/lake")
    ingest_raw_folder(
        spark,
        write_files(tmp_path / "raw", {"_x.csv": text, ".y.csv": text}),
        lake.root,
    )
    for name in ("_x", ".y"):
        bronze_df = read_table(spark, lake.bronze(name))
        assert_rows_equal(
            bronze_df,
            [(1, 'Av. Sol\n\n "Lima", \\', 5), (2, None, None), (3, "a\n", None)],
        )


def test_generic_silver_deduplicates_after_type_inference(spark, tmp_path, raw_folder):
    lake = Lake(f"{tmp_path}/lake")
    manifest = ingest_and_deduplicate(spark, raw_folder, lake.root, ["pagos"])

    assert_rows_equal(manifest, [("pagos", 5, 3, "payment_id,monto s/.,fecha pago")])
    silver_df = read_table(spark, lake.generic_silver("pagos"))
    assert_rows_equal(
        silver_df, [(1, 5.0, "ayer"), (1, 5.0, "Ayer"), (None, 2.0, None)]
    )
    assert_rows_equal(clean_generic(silver_df), silver_df)


def test_deduplication_stops_at_first_missing_bronze_table(spark, tmp_path, raw_folder):
    ingest_raw_folder(spark, raw_folder, f"{tmp_path}/lake")
    with pytest.raises(FileNotFoundError, match="castigos"):
        deduplicate_bronze(
            spark, f"{tmp_path}/lake", ["pagos", "castigos", "metas [2025]"]
        )
    assert [path.name for path in (tmp_path / "lake/silver/generic").iterdir()] == [
        "pagos"
    ]


def test_column_name_collision_fails_fast(spark):
    with pytest.raises(ValueError, match="collide.*monto"):
        clean_generic(from_records(spark, [(1, 2)], "`Monto` long, ` monto` long"))


def test_typed_cleaning_normalizes_column_names(spark):
    schema = "`Product ID` long, PRODUCTO string, ` Categoria` string"
    raw_df = from_records(spark, [(1, " Plan\t", " Salud"), (None, "x", "y")], schema)
    silver_df = clean_to_silver(raw_df, PRODUCTOS)
    assert silver_df.columns == PRODUCTOS.columns
    assert_rows_equal(silver_df, [(1, "Plan\t", "SALUD")])


@pytest.mark.parametrize(
    ("folder", "name"),
    [("raw", "deuda.csv.csv"), ("bronze/incoming", "incoming.csv"), ("raw", "..csv")],
)
def test_ingestion_rejects_file_names_that_would_overwrite_inputs(
    spark, tmp_path, folder, name
):
    inputs = {"bronze/deuda.csv": "id\n1\n", f"{folder}/{name}": "id\n2\n"}
    with pytest.raises(FileExistsError):
        ingest_raw_folder(
            spark, f"{write_files(tmp_path, inputs)}/{folder}", str(tmp_path)
        )
    assert {path: (tmp_path / path).read_text() for path in inputs} == inputs


def test_non_utf8_file_requires_explicit_encoding(spark, tmp_path):
    # Synthetic test files: one encoded in Latin-1, and one valid UTF-8 file whose text was corrupted upstream.
    lake = Lake(f"{tmp_path}/lake")
    raw_dir = write_files(tmp_path / "raw", {"notas.csv": "nota\nPe\ufffda\n"})
    assert ingest_raw_folder(spark, raw_dir, lake.root).first().outcome == "written"

    (tmp_path / "raw/notas.csv").write_text("nota\nPeña\n", encoding="latin-1")
    with pytest.raises(UnreadableCsvError, match="UTF-8"):
        ingest_raw_folder(spark, raw_dir, lake.root)
    ingest_raw_folder(spark, raw_dir, lake.root, encoding="ISO-8859-1")
    assert_rows_equal(read_table(spark, lake.bronze("notas")), [("Peña",)])


def test_text_columns_preserve_leading_zeros(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"clientes.csv": "id, DNI \n007,00000001\n8,NA\n"}
    )
    ingest_raw_folder(spark, raw_dir, str(tmp_path), text_columns=["dni"])
    assert_rows_equal(
        read_table(spark, Lake(str(tmp_path)).bronze("clientes")),
        [(7, "00000001"), (8, None)],
    )
