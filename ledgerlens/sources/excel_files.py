"""Read many Excel workbooks (``.xlsx``) in parallel, first sheet only.

Spark has no Excel source.  An ``.xlsx`` file is a zip of XML parts, so each
workbook is loaded as one binary row and decoded once, inside ``mapInPandas``,
with the standard library.  A workbook holds at most 1,048,576 rows by the
format's own limit, which bounds the memory of one decode.

Decoding covers shared and inline strings, sparse cells, and date-styled
serial numbers (1900 and 1904 systems), which come out as 'yyyy-MM-dd',
followed by the time of day where the cell has one.
Binary ``.xls`` workbooks are not decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.csv_files import binary_files, decoded_rows, upload_lines_of

# Code in this module runs inside Python workers; ship it by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_xlsx(content: bytes) -> list[tuple[int, list[str | None]]]:
    """Rows of the first sheet as ``(row_no, cells)``; row_no is 1-based, and row 1
    is always there, as wide as the sheet's used range.

    Self-contained (standard library only) so that executors need nothing
    beyond Python itself.
    """
    import datetime
    import io
    import re
    import zipfile
    import xml.etree.ElementTree as ET

    main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
    pkg_rel = "{http://schemas.openxmlformats.org/package/2006/relationships}"
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())

    def part(name: str):
        return ET.fromstring(zf.read(name))

    wb = part("xl/workbook.xml")
    pr = wb.find(f"{main}workbookPr")
    epoch = datetime.date(1899, 12, 30)
    if pr is not None and pr.get("date1904") in ("1", "true"):
        epoch = datetime.date(1904, 1, 1)
    first_sheet = wb.find(f"{main}sheets")[0]
    rid = first_sheet.get(f"{rel_ns}id")
    target = "xl/worksheets/sheet1.xml"
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in part("xl/_rels/workbook.xml.rels").iter(f"{pkg_rel}Relationship"):
            if rel.get("Id") == rid:
                t = rel.get("Target")
                target = t.lstrip("/") if t.startswith("/") else "xl/" + t
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        for si in part("xl/sharedStrings.xml").iter(f"{main}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{main}t")))
    date_styles: set[int] = set()
    if "xl/styles.xml" in names:
        st = part("xl/styles.xml")
        custom = {}
        fmts = st.find(f"{main}numFmts")
        if fmts is not None:
            for f in fmts:
                custom[int(f.get("numFmtId"))] = f.get("formatCode") or ""
        xfs = st.find(f"{main}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs):
                fid = int(xf.get("numFmtId") or 0)
                code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fid, ""))
                if 14 <= fid <= 22 or 45 <= fid <= 47 or re.search(r"[dmy]", code, re.I):
                    date_styles.add(i)

    def col_index(ref: str) -> int:
        n = 0
        for ch in ref:
            if ch.isalpha():
                n = n * 26 + (ord(ch.upper()) - 64)
            else:
                break
        return n - 1

    rows: list[tuple[int, list[str | None]]] = []
    used = 0
    with zf.open(target) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == f"{main}dimension":
                used = col_index((el.get("ref") or "").split(":")[-1]) + 1
            if el.tag != f"{main}row":
                continue
            r_no = int(el.get("r") or (len(rows) + 1))
            cells: dict[int, str | None] = {}
            for c in el.iter(f"{main}c"):
                idx = col_index(c.get("r") or "") if c.get("r") else len(cells)
                kind = c.get("t")
                v = c.find(f"{main}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{main}is")
                    val = "".join(t.text or "" for t in is_.iter(f"{main}t")) if is_ is not None else None
                elif v is None or v.text is None:
                    val = None
                elif kind == "s":
                    val = shared[int(v.text)]
                elif kind in ("str", "e"):
                    val = v.text
                elif kind == "b":
                    val = "TRUE" if v.text == "1" else "FALSE"
                elif int(c.get("s") or 0) in date_styles:
                    num = float(v.text)
                    day = epoch + datetime.timedelta(days=int(num))
                    seconds = round(num % 1 * 86_400)
                    val = f"{day.isoformat()} {datetime.timedelta(seconds=seconds)!s:0>8}" if 0 < seconds < 86_400 else day.isoformat()
                else:
                    num = float(v.text)
                    val = str(int(num)) if num.is_integer() and "e" not in v.text.lower() and "." not in v.text else v.text
                cells[idx] = val
            width = max(cells) + 1 if cells else 0
            rows.append((r_no, [cells.get(i) for i in range(width)]))
            el.clear()
    # Blank cells are left out of a sheet, so a header may be wider than its last text.
    header = rows.pop(0)[1] if rows and rows[0][0] == 1 else []
    return [(1, header + [None] * (used - len(header))), *rows]


def numbered_lines(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(line number, cells) of the first sheet; sheet row 1 is the header, line 0."""
    return ((row_no - 1, cells) for row_no, cells in decode_xlsx(data))


def read_xlsx_uploads(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Workbooks named ``<id>.xlsx`` into ``(upload_id, line_no, cells)``:
    row 1 is the header, later rows are lines fitted to the header's width,
    empty cells null."""
    return upload_lines_of(decoded_rows(binary_files(spark, paths), lambda _, data: numbered_lines(data)))
