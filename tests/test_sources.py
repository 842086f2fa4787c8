"""File readers on small files the tests write (contents made up for the test)."""

import io
import os
import tempfile
import zipfile

from ledgerlens.sources.csv_files import read_csv_uploads
from ledgerlens.sources.excel_files import decode_xlsx, read_xlsx_uploads
from ledgerlens.operators.clean import clean_sales
from ledgerlens.operators.forecast import product_trends
from ledgerlens.sources import uploaded_files
from ledgerlens.sources.uploaded_files import read_upload_folder, uploads_from_folder


def _folder():
    return tempfile.mkdtemp(prefix="ledgerlens-test-files-")


def test_csv_headers_quotes_bom_and_latin1(spark):
    d = _folder()
    with open(os.path.join(d, "1.csv"), "wb") as f:
        f.write('﻿Name,Note,Amount\n"Doe, J","say ""hi""\nthen go",5\nShort\n'.encode("utf-8"))
    with open(os.path.join(d, "2.csv"), "wb") as f:
        f.write("Customer,Sales\nJosé,10,extra\n".encode("iso-8859-1"))
    got = {(r["upload_id"], r["line_no"]): list(r["cells"]) for r in read_csv_uploads(spark, d, detect_encoding=True).collect()}
    assert got == {
        (1, 1): ["Doe, J", 'say "hi"\nthen go', "5"],
        (1, 2): ["Short", None, None],
        (2, 1): ["José", "10"],
    }


def _xlsx(rows_xml: str, styles: bool = True) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="A" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}><si><t>Order Date</t></si><si><t>Sales</t></si></sst>")
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


def test_xlsx_shared_strings_dates_and_sparse_cells(spark):
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Note</t></is></c></row>'
        '<row r="2"><c r="A2" s="1"><v>45000</v></c><c r="C2" t="inlineStr"><is><t>x</t></is></c></row>'
    )
    data = _xlsx(rows)
    assert decode_xlsx(data) == [(1, ["Order Date", "Sales", "Note"]), (2, ["2023-03-15", None, "x"])]
    d = _folder()
    with open(os.path.join(d, "5.xlsx"), "wb") as f:
        f.write(data)
    got = [(r["upload_id"], r["line_no"], list(r["cells"])) for r in read_xlsx_uploads(spark, d).collect()]
    assert got == [(5, 1, ["2023-03-15", None, "x"])]


def test_mixed_folder_refuses_other_extensions(spark):
    d = _folder()
    with open(os.path.join(d, "1.CSV"), "w") as f:
        f.write("A,B\n1,2\n")
    with open(os.path.join(d, "2.txt"), "w") as f:
        f.write("A,B\n1,2\n")
    got = {(r["upload_id"], r["status"]) for r in read_upload_folder(spark, d).collect()}
    assert got == {(1, "read"), (2, "refused_extension")}


def test_csv_of_any_width_with_blank_headers_and_lines(spark):
    d = _folder()
    headers = {1: ["A", "B", ""], 2: ["h"] * 255 + ["", *["h"] * 44], 3: ["w"] * 256, 4: ["only"]}
    for i, header in headers.items():
        with open(os.path.join(d, f"{i}.csv"), "w") as f:
            f.write(",".join(header) + "\n\n" + ",".join(str(n) for n in range(len(header))) + "\n")
    got = {(r["upload_id"], r["line_no"]): list(r["cells"]) for r in read_csv_uploads(spark, d).collect()}
    for i, header in headers.items():
        assert got[i, 1] == [None] * len(header)
        assert got[i, 2] == [str(n) for n in range(len(header))]
    assert len(got) == 8


def test_folder_of_files_yields_trends(spark):
    d = _folder()
    names = ["Order Date", "Region", "Category", "Product", "Sales", "Profit", "Discount", "Order ID", "Customer Name"]
    with open(os.path.join(d, "1.csv"), "w") as f:
        f.write(",".join(names) + "\n")
        for month in range(1, 7):
            f.write(f"2023-{month:02d}-05,East,Tools,Saw,{month * 100},1,0,S{month},Ann\n")
    cells = [*names, "2023-07-01", "East", "Tools", "Saw", "700", "1", "0", "S7", "Ann"]
    letters = "ABCDEFGHI"
    rows = "".join(
        f'<row r="{r + 1}">' + "".join(f'<c r="{c}{r + 1}" t="inlineStr"><is><t>{cells[9 * r + k]}</t></is></c>' for k, c in enumerate(letters)) + "</row>"
        for r in range(2)
    )
    with open(os.path.join(d, "2.xlsx"), "wb") as f:
        f.write(_xlsx(rows))
    uploads, lines = uploads_from_folder(spark, d)
    trends = product_trends(clean_sales(lines, uploads)).collect()
    assert [(r["product"], r["trend"]) for r in trends] == [("Saw", "increasing")]


def test_xlsx_keeps_the_time_of_day():
    head = '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    assert decode_xlsx(_xlsx(head + '<row r="2"><c r="A2" s="1"><v>45000.25</v></c></row>'))[1] == (2, ["2023-03-15 06:00:00"])


def test_only_files_to_decode_are_read(spark, tmp_path, monkeypatch):
    read = []
    files = uploaded_files.binary_files
    monkeypatch.setattr(uploaded_files, "binary_files", lambda *args: read.append(files(*args)) or read[-1])
    for name in ("1.csv", "2.CSV", "3.txt", "4.xls"):
        (tmp_path / name).write_text("Sales\n5\n")
    (tmp_path / "5.XlsX").write_bytes(_xlsx('<row r="1"><c r="A1"><v>5</v></c></row><row r="2"><c r="A2"><v>6</v></c></row>'))
    rows = uploaded_files.read_upload_folder(spark, str(tmp_path)).where("status = 'read'")
    assert {(r["upload_id"], *r["cells"]) for r in rows.collect()} == {(1, "5"), (2, "5"), (5, "6")}
    names = [sorted(path.rsplit("/", 1)[1] for path in found.inputFiles()) for found in read]
    assert names[:2] == [["1.csv", "2.CSV"], ["5.XlsX"]]
