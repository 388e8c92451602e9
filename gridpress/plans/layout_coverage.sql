-- Share of filled 'Database' cells that each fully valid layout keeps.
WITH books AS (
    SELECT DISTINCT book_id FROM decoded_books WHERE list_contains(sheet_names, 'Database')
), cells AS (
    SELECT DISTINCT c.book_id, c."row", c.col FROM sheet_cells c JOIN books USING (book_id)
    WHERE c.sheet = 'Database' AND c.text IS NOT NULL AND c.text <> ''
), secs AS (SELECT DISTINCT * FROM layouts),
t AS (SELECT *, count(*) OVER (PARTITION BY layout, title) AS title_count FROM secs),
valid AS (
    SELECT layout FROM t GROUP BY layout
    HAVING bool_and(least(min_row, max_row, min_col, max_col) >= 1 AND min_row <= max_row
                    AND min_col <= max_col AND title_count = 1)
), total AS (SELECT count(*) AS filled FROM cells)
SELECT v.layout, total.filled::BIGINT AS filled,
       (SELECT count(*) FROM cells c WHERE EXISTS (
            SELECT 1 FROM secs s WHERE s.layout = v.layout
              AND c."row" BETWEEN s.min_row AND s.max_row AND c.col BETWEEN s.min_col AND s.max_col))::BIGINT AS covered,
       CASE WHEN total.filled > 0 THEN (SELECT count(*) FROM cells c WHERE EXISTS (
            SELECT 1 FROM secs s WHERE s.layout = v.layout
              AND c."row" BETWEEN s.min_row AND s.max_row AND c.col BETWEEN s.min_col AND s.max_col)) / total.filled END AS share
FROM valid v, total
