-- Distinct cells holding a spreadsheet error value.
SELECT DISTINCT book_id, sheet, "row", col, text AS code FROM sheet_cells WHERE kind = 'error'
