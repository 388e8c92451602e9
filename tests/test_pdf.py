"""The PDF renderer: file structure, text round trip and pagination."""

from __future__ import annotations

import re
import zlib


def section(title, rows, n_cols=2, page_break=False):
    texts = [t for row in rows for t in row]
    return {"ordinal": 1, "title": title, "page_break": page_break, "min_row": 1, "min_col": 1,
            "n_rows": len(rows), "n_cols": n_cols, "texts": texts}


def _strings(ops: bytes) -> list[str]:
    """Strings shown with Tj: literal ones with escapes resolved, and those
    of the composite font by their UTF-16 codes."""
    out = []
    for literal, codes in re.findall(rb"(?:\(((?:\\.|[^\\)])*)\)|<([0-9a-f]+)>) Tj", ops, re.S):
        if codes:
            out.append(bytes.fromhex(codes.decode()).decode("utf-16-be"))
        else:
            out.append(re.sub(rb"\\(.)", rb"\1", literal, flags=re.S).decode("cp1252"))
    return out


def page_texts(pdf: bytes) -> list[list[str]]:
    return [_strings(zlib.decompress(m.group(1))) for m in re.finditer(rb"stream\n(.*?)\nendstream", pdf, re.S)]


def test_report_sizes_add_up_over_books(spark, odd):
    from pyspark.sql import functions as F

    from gridpress.plans import sheet_reports

    sizes = {r["layout"]: r for r in sheet_reports.report_size_by_layout(spark, odd).collect()}
    one = sheet_reports.pdf_page_counts(spark, odd).agg(F.count("*"), F.sum("n_pages"), F.sum("pdf_bytes")).first()
    assert tuple(sizes["standard"])[1:] == tuple(one)
    assert all(r["pages"] >= r["reports"] == one[0] for r in sizes.values()) and len(sizes) > 3


def test_report_text_equals_titles_and_cells(spark, odd):
    from gridpress.plans import sheet_reports
    from gridpress.operators.pdf_text import without_space
    from pyspark.sql import functions as F

    books, cells, layouts = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("decoded_books", "sheet_cells", "layouts"))
    cut = sheet_reports.book_sections(books, cells, sheet_reports.load_layout(layouts, "standard"))
    body = F.transform("sections", lambda s: F.concat(
        s["title"], F.when(s["n_rows"] == 0, "No data").otherwise(F.array_join(s["texts"], ""))))
    expected = cut.select("book_id", without_space(F.array_join(body, "")).alias("text"))
    found = sheet_reports.report_text(spark, odd)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in expected.collect()}
    assert found.count() > 50
