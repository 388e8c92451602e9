-- Last row and column, stored and filled positions per book and sheet.
WITH c AS (SELECT DISTINCT book_id, sheet, "row", col, text FROM sheet_cells)
SELECT book_id, sheet, max("row")::INTEGER AS last_row, max(col)::INTEGER AS last_col,
       count(*)::BIGINT AS cells, count(*) FILTER (WHERE text IS NOT NULL AND text <> '')::BIGINT AS filled
FROM c GROUP BY book_id, sheet
