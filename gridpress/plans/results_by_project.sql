-- Numbers below the leftmost 'Result' header per project and unit of each path's newest workbook.
WITH n AS (SELECT path, arg_max(book_id, (modificationTime, book_id)) AS book_id FROM decoded_books
           WHERE list_contains(sheet_names, 'Database') GROUP BY path),
c AS (SELECT DISTINCT book_id, "row", col, kind, text, num FROM sheet_cells WHERE sheet = 'Database'),
p AS (SELECT k.book_id, arg_min(k."row", k."row") AS "row" FROM c k
      WHERE k.col = 1 AND k."row" BETWEEN 1 AND 18 AND k.text = 'Project code' GROUP BY 1),
h AS (SELECT book_id, min(col) FILTER (text = 'Result') AS r, min(col) FILTER (text = 'Unit') AS u
      FROM c WHERE "row" = 8 AND col >= 3 GROUP BY 1),
v AS (SELECT n.path, pv.text AS project, u.text AS unit, r.num
      FROM n JOIN h USING (book_id)
      JOIN c r ON r.book_id = n.book_id AND r.col = h.r AND r."row" > 8 AND r.kind IN ('int', 'float')
                  AND r.num IS NOT NULL AND NOT isnan(r.num)
      LEFT JOIN c u ON u.book_id = n.book_id AND u.col = h.u AND u."row" = r."row"
      LEFT JOIN p ON p.book_id = n.book_id
      LEFT JOIN c pv ON pv.book_id = n.book_id AND pv.col = 2 AND pv."row" = p."row")
SELECT project, unit, count(DISTINCT path)::BIGINT AS workbooks, count(*)::BIGINT AS results,
       min(num) AS lowest, quantile_disc(num, 0.5) AS median, max(num) AS highest
FROM v GROUP BY project, unit
