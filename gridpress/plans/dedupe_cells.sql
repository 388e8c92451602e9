-- The cell table with one row per (book, sheet, row, col) position.
SELECT DISTINCT book_id, sheet, "row", col, kind, text, num, ts FROM sheet_cells
