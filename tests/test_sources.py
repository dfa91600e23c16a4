"""Readers and writers: workbooks, CSV with malformed lines, partitioned tables."""

import datetime as dt
import os
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from studiobook.schemas import BOOKINGS
from studiobook.sources import sinks
from studiobook.sources.csv import read_csv
from studiobook.sources.sinks import export_csv, read_exported_csv, write_table
from studiobook.sources.workbooks import column_index, read_workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
_REL = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _workbook(path, sheet_xml, shared=None, sheet_name="Bookings"):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {_NS} {_R}><sheets><sheet name="Other" '
                    f'sheetId="2" r:id="rId2"/><sheet name="{sheet_name}" sheetId="1" '
                    f'r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships {_REL}><Relationship Id="rId1" Type="ws" '
                    f'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="ws" '
                    f'Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {_NS}><sheetData>{sheet_xml}"
                    "</sheetData></worksheet>")
        zf.writestr("xl/worksheets/sheet2.xml", f"<worksheet {_NS}><sheetData><row r=\"1\">"
                    '<c r="A1" t="inlineStr"><is><t>booking_ref</t></is></c></row>'
                    "</sheetData></worksheet>")
        if shared is not None:
            items = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared[:-1])
            items += f"<si><r><t>{shared[-1][:3]}</t></r><r><t>{shared[-1][3:]}</t></r></si>"
            zf.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{items}</sst>")


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_workbooks_with_shared_strings_and_gaps(spark, tmp_path):
    shared = ["booking_ref", " Ana  Núñez ", "total", "email", "BK-7"]
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>3</v></c>'
             '<c r="D1" t="s"><v>2</v></c></row>'
             '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="D2"><v>1250.5</v></c></row>'
             '<row r="3"></row>'
             '<row r="5"><c r="B5" t="inlineStr"><is><t xml:space="preserve"> a@b.c </t></is>'
             '</c><c r="C5" t="s"><v>1</v></c></row>')
    os.makedirs(tmp_path / "branch")
    _workbook(str(tmp_path / "branch" / "one.xlsx"), sheet, shared)
    _workbook(str(tmp_path / "other.xlsx"), sheet, shared, sheet_name="Elsewhere")
    out = read_workbooks(spark, str(tmp_path), ["booking_ref", "email", "total", "remarks"])
    rows = sorted(out.collect(), key=lambda r: r["source_row"])
    assert [tuple(r) for r in rows] == [
        ("branch/one.xlsx", 2, "BK-7", None, "1250.5", None),
        ("branch/one.xlsx", 5, None, " a@b.c ", None, None)]


def test_csv_keeps_malformed_lines(spark, small_root, tmp_path):
    bookings = spark.read.parquet(f"{small_root}/bookings.parquet").distinct()
    export_csv(bookings, str(tmp_path / "csv"))
    # Made-up malformed records.
    with open(tmp_path / "csv" / "zz.csv", "w") as fh:
        fh.write(",".join(BOOKINGS.names) + "\n1,2\nx,1,P,2024-01-01T00:00:00.000000,,,,,,,,,\n")
    out = read_csv(spark, str(tmp_path / "csv"), BOOKINGS)
    bad = out.where("corrupt_record is not null").collect()
    assert len(bad) == 2 and all(r["booking_id"] is None for r in bad)
    good = out.where("corrupt_record is null").drop("corrupt_record")
    assert good.exceptAll(bookings).count() == 0 and bookings.exceptAll(good).count() == 0


def test_csv_round_trip_keeps_spaces_and_text(spark, tmp_path):
    rows = [(1, ' a, "b" ', "line\nbreak", None, "")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string")
    export_csv(df, str(tmp_path / "x"))
    back = read_exported_csv(spark, str(tmp_path / "x"), df.schema)
    assert back.collect() == df.collect()


def test_partition_replace_and_append(spark, tmp_path):
    path = str(tmp_path / "t")
    at = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(1, at, "a"), (2, dt.date(2024, 2, 1), "b")],
                               "id long, month date, v string")
    write_table(df, path, "errorifexists", ["month"])
    write_table(spark.createDataFrame([(3, at, "c")], df.schema), path, "overwrite", ["month"])
    files_before = sorted(os.listdir(os.path.join(path, "month=2024-02-01")))
    write_table(spark.createDataFrame([(4, dt.date(2024, 2, 1), "d")], df.schema), path,
                "append", ["month"])
    back = spark.read.schema(df.schema).parquet(path)
    assert sorted((r.id, r.v) for r in back.collect()) == [(2, "b"), (3, "c"), (4, "d")]
    after = sorted(os.listdir(os.path.join(path, "month=2024-02-01")))
    assert set(files_before) <= set(after)


def test_money_survives_csv(spark, tmp_path):
    df = spark.createDataFrame([(Decimal("-12.50"),)], "m decimal(18,2)")
    export_csv(df, str(tmp_path / "m"))
    assert read_exported_csv(spark, str(tmp_path / "m"), df.schema).first()[0] == \
        Decimal("-12.50")
    assert df.select(F.col("m") * 2).first()[0] == Decimal("-25.00")


def test_versions_pick_the_newest_complete_one(spark, tmp_path):
    from studiobook.sources.versions import commit_version, latest_version, new_version
    root = str(tmp_path / "artifacts")
    assert latest_version(spark, root) is None
    first = new_version(root)
    spark.range(3).write.parquet(f"{first}/t")
    commit_version(spark, first)
    second = new_version(root)
    spark.range(5).write.parquet(f"{second}/t")
    commit_version(spark, second)
    unfinished = new_version(root)
    spark.range(7).write.parquet(f"{unfinished}/t")
    assert first < second < unfinished
    assert latest_version(spark, root) == second
    assert spark.read.parquet(f"{latest_version(spark, root)}/t").count() == 5


def test_partitioned_write_makes_few_files(spark, tmp_path):
    rows = spark.range(0, 3200, 1, 16).selectExpr("id", "id % 20 AS part")
    write_table(rows, str(tmp_path / "t"), partition_by=["part"])
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == 20
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3200


def test_large_csv_exports_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    rows = spark.range(35).coalesce(1)
    export_csv(rows, str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 4
    back = read_exported_csv(spark, str(tmp_path / "csv"), rows.schema)
    assert sorted(r["id"] for r in back.collect()) == list(range(35))
