"""Tests for reading and writing CSV delivery files. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from tests import awkward
from tests.support import (
    PROGRAMME,
    TOTAL,
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    collect_tuples,
)
from transfer_atlas.plans.ingest import ingest, ingest_files
from transfer_atlas.queries.transactions import indicators_from_payments
from transfer_atlas.settings import Programme
from transfer_atlas.sources.delivery import to_published_layout, read_lines
from transfer_atlas.sources.outputs import QUARANTINE

VALID_LINE = f"1,Alfa,2023,{PROGRAMME},{TOTAL},9.5"


def write_and_read_lines(spark, path, *lines):
    path.write_text("\n".join(lines), encoding="utf-8")
    return read_lines(spark, str(path))


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, session_setting):
    session_setting("spark.sql.files.maxPartitionBytes", 2000)
    session_setting("spark.sql.files.openCostInBytes", 1)
    lines_by_file = {
        name: [f"{name} {i}" for i in range(size)]
        for name, size in zip("abc", (900, 3, 500))
    }
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress("\n".join(lines_by_file["c"]).encode())
    )
    (tmp_path / "b.csv").write_bytes("\r\n".join(lines_by_file["b"]).encode())
    (tmp_path / "a.csv").write_text("\n".join(lines_by_file["a"]) + "\n")
    (tmp_path / "empty.csv").touch()
    expected = list(
        enumerate(lines_by_file["a"] + lines_by_file["b"] + lines_by_file["c"], start=1)
    )
    assert (
        collect_tuples(read_lines(spark, str(tmp_path)), "line_no", "raw_line")
        == expected
    )


def test_new_delivery_overwrites_rows_and_quarantine(spark, tmp_path, outputs):
    malformed_lines = write_and_read_lines(
        spark, tmp_path / "first.csv", awkward.HEADER, "1;Alfa;2023"
    )
    assert ingest(malformed_lines, outputs).isEmpty()
    assert collect_tuples(outputs.read(QUARANTINE)) == [
        (2, "first.csv", "bad_shape", "1;Alfa;2023")
    ]

    header = awkward.BYTE_ORDER_MARK + awkward.HEADER
    loaded = ingest(
        write_and_read_lines(spark, tmp_path / "second.csv", header, "", VALID_LINE),
        outputs,
    )
    assert collect_tuples(loaded) == [(3, 1, "Alfa", 2023, PROGRAMME, TOTAL, 9.5)]
    assert outputs.read(QUARANTINE).isEmpty()


def test_ingest_accepts_extra_and_reordered_columns(spark, tmp_path, outputs):
    header = "ano,value,co_mun,no_mun,social_categoria,social_subcategoria,valor"
    line = f'2023,"Anuário, p. 3",1,Alfa,Outro,{TOTAL},9.5'
    path = tmp_path / "wide.csv"
    lines = write_and_read_lines(
        spark, path, awkward.BYTE_ORDER_MARK + header, line, VALID_LINE
    )
    programme = Programme(category="Outro")
    assert collect_tuples(ingest(lines, outputs, programme)) == [
        (2, 1, "Alfa", 2023, "Outro", TOTAL, 9.5)
    ]
    assert collect_tuples(outputs.read(QUARANTINE), "line_no", "reason") == [
        (3, "bad_shape")
    ]


def test_each_file_is_parsed_with_its_own_header(
    spark, tmp_path, outputs, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", 500)
    category_fields = f"{PROGRAMME},{TOTAL}"
    header_suffix = "social_categoria,social_subcategoria,valor"
    lines_by_file = {
        "a.csv": [awkward.HEADER, VALID_LINE],
        "b.csv": [
            f'"ano",no_mun,co_mun,{header_suffix}',
            *[f'2021,"B, ""b""",9000017,{category_fields},1'] * 40,
        ],
        "c.csv": [VALID_LINE],
        "d.csv": [
            "",
            f"ano,no_mun,codigo,{header_suffix}",
            f"2021,Delta,4,{category_fields},1",
        ],
    }
    (tmp_path / "in").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "in" / name).write_text("\n".join(lines), encoding="utf-8")
    loaded = ingest_files(str(tmp_path / "in"), outputs)
    assert collect_tuples(
        loaded, "line_no", "territory_id", "territory_name", "year"
    ) == [
        (2, 1, "Alfa", 2023),
        *((line_no, 9000017, 'B, "b"', 2021) for line_no in range(4, 44)),
        (44, 1, "Alfa", 2023),
    ]
    assert collect_tuples(outputs.read(QUARANTINE)) == [
        (47, "d.csv", "bad_shape", lines_by_file["d.csv"][2])
    ]


def test_reordered_columns_use_same_validation_rules(
    spark, awkward_dir, tmp_path, outputs
):
    lines = [f"note,{line}" if line else "" for line in awkward.CSV_LINES]
    loaded = ingest(write_and_read_lines(spark, tmp_path / "wide.csv", *lines), outputs)
    assert_same_rows(loaded, run_reference_sql("csv_ingest", awkward_dir))
    expected_rejects = run_reference_sql("csv_rejects", awkward_dir).select(
        ["line_no", "reason"]
    )
    assert_same_rows(
        outputs.read(QUARANTINE).select("line_no", "reason"), expected_rejects
    )


def test_read_lines_avoids_shuffle_and_fails_if_splits_change(
    spark, tmp_path, session_setting
):
    lines = write_and_read_lines(spark, tmp_path / "a.csv", *[VALID_LINE] * 50)
    assert "FileScan text" in get_physical_plan(
        lines
    ) and "hashpartitioning" not in get_physical_plan(lines)
    session_setting("spark.sql.files.maxPartitionBytes", 500)
    with pytest.raises(SparkRuntimeException, match="changed while it was being read"):
        lines.select("line_no").collect()


@pytest.mark.parametrize("text", ["", VALID_LINE])
def test_ingest_accepts_file_without_header(spark, tmp_path, outputs, text):
    lines = write_and_read_lines(spark, tmp_path / "bare.csv", text)
    assert ingest(lines, outputs).count() == len(text.splitlines())


def test_indicators_round_trip_through_csv(spark, awkward_dir, outputs):
    written = indicators_from_payments(spark, awkward_dir, outputs.root)
    loaded = ingest(read_lines(spark, f"{outputs.root}/delivery"), outputs)
    assert_same_rows(to_published_layout(loaded), written.filter("no_mun IS NOT NULL"))
    assert (
        outputs.read(QUARANTINE).count() == written.filter("no_mun IS NULL").count() > 0
    )
