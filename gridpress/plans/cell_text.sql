-- Printed text of every distinct stored cell: null becomes the empty string.
SELECT DISTINCT book_id, sheet, "row", col, coalesce(text, '') AS display FROM sheet_cells
