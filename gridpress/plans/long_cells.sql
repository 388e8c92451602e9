-- Distinct cells whose text is longer than 1,000 code points.
SELECT DISTINCT book_id, sheet, "row", col, length(text)::INTEGER AS n_chars
FROM sheet_cells WHERE length(text) > 1000
