-- Grid rows, first-row columns and column width per book and 'standard' section.
WITH books AS (
    SELECT DISTINCT book_id FROM decoded_books
), last AS (
    SELECT c.book_id, max(c."row") AS last_row
    FROM sheet_cells c JOIN books b USING (book_id) WHERE c.sheet = 'Database' GROUP BY c.book_id
), secs AS (
    SELECT DISTINCT ordinal, min_row, max_row, min_col, max_col FROM layouts WHERE layout = 'standard'
), g AS (
    SELECT l.book_id, s.ordinal,
           greatest(least(s.max_row, coalesce(l.last_row, 0)) - s.min_row + 1, 0) AS n_rows,
           s.max_col - s.min_col + 1 AS width_cols
    FROM last l, secs s
)
SELECT book_id, ordinal, n_rows::INTEGER AS n_rows,
       (CASE WHEN n_rows > 0 THEN width_cols ELSE 0 END)::INTEGER AS n_cols,
       (CASE WHEN n_rows > 0 THEN 600 // width_cols ELSE 600 END)::INTEGER AS width
FROM g
