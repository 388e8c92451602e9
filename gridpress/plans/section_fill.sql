-- Filled and blank grid positions per book and 'standard' section.
WITH books AS (
    SELECT DISTINCT book_id FROM decoded_books
), cells AS (
    SELECT DISTINCT c.book_id, c."row", c.col, c.text
    FROM sheet_cells c JOIN books b USING (book_id) WHERE c.sheet = 'Database'
), last AS (
    SELECT book_id, max("row") AS last_row FROM cells GROUP BY book_id
), secs AS (
    SELECT DISTINCT ordinal, min_row, max_row, min_col, max_col FROM layouts WHERE layout = 'standard'
), g AS (
    SELECT l.book_id, s.*, least(s.max_row, coalesce(l.last_row, 0)) AS end_row,
           greatest(least(s.max_row, coalesce(l.last_row, 0)) - s.min_row + 1, 0) * (s.max_col - s.min_col + 1) AS positions
    FROM last l, secs s
)
SELECT g.book_id, g.ordinal, g.positions::BIGINT AS positions,
       count(c.text) FILTER (WHERE c.text <> '')::BIGINT AS filled,
       (g.positions - count(c.text) FILTER (WHERE c.text <> ''))::BIGINT AS blank
FROM g LEFT JOIN cells c
  ON c.book_id = g.book_id AND c."row" BETWEEN g.min_row AND g.end_row AND c.col BETWEEN g.min_col AND g.max_col
GROUP BY g.book_id, g.ordinal, g.positions
