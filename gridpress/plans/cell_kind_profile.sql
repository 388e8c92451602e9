-- Cells, books, null and empty texts per cell kind over distinct positions.
WITH c AS (SELECT DISTINCT book_id, sheet, "row", col, kind, text FROM sheet_cells)
SELECT kind, count(*)::BIGINT AS cells, count(DISTINCT book_id)::BIGINT AS books,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_text,
       count(*) FILTER (WHERE text = '')::BIGINT AS empty_text
FROM c GROUP BY kind
