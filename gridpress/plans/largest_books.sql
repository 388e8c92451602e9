-- The ten books with most distinct cell positions, ties by book id.
WITH p AS (SELECT DISTINCT book_id, sheet, "row", col FROM sheet_cells),
s AS (SELECT book_id, count(*)::BIGINT AS cells, count(DISTINCT sheet)::BIGINT AS sheets FROM p GROUP BY book_id)
SELECT (row_number() OVER (ORDER BY cells DESC, book_id))::INTEGER AS rank, book_id, cells, sheets
FROM s ORDER BY cells DESC, book_id LIMIT 10
