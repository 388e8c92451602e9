-- Each book's whole 'standard' report: body and styled page.
WITH books AS (
    SELECT DISTINCT book_id FROM decoded_books WHERE list_contains(sheet_names, 'Database')
), cells AS (
    SELECT DISTINCT c.book_id, c."row", c.col, c.text
    FROM sheet_cells c JOIN books b USING (book_id) WHERE c.sheet = 'Database'
), last AS (
    SELECT b.book_id, max(c."row") AS last_row FROM books b LEFT JOIN cells c USING (book_id) GROUP BY b.book_id
), secs AS (
    SELECT DISTINCT ordinal, title, min_row, max_row, min_col, max_col, page_break FROM layouts WHERE layout = 'standard'
), g AS (
    SELECT l.book_id, s.ordinal, s.title, s.min_row, s.min_col, s.max_col,
           coalesce(s.page_break, false) AS page_break,
           coalesce(greatest(least(s.max_row, coalesce(l.last_row, 0)) - s.min_row + 1, 0), 0) AS n_rows,
           s.max_col - s.min_col + 1 AS n_cols
    FROM last l, secs s
), rows_ AS (
    SELECT book_id, ordinal, unnest(range(min_row, min_row + n_rows)) AS "row" FROM g
), pos AS (
    SELECT r.book_id, r.ordinal, r."row", unnest(range(g.min_col, g.max_col + 1)) AS col, g.n_cols
    FROM rows_ r JOIN g USING (book_id, ordinal)
), tr AS (
    SELECT p.book_id, p.ordinal, p."row",
           string_agg('<td width="' || (600 // p.n_cols)::VARCHAR || '">' || replace(replace(replace(coalesce(c.text, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>', '' ORDER BY p.col) AS tds
    FROM pos p LEFT JOIN cells c ON c.book_id = p.book_id AND c."row" = p."row" AND c.col = p.col
    GROUP BY p.book_id, p.ordinal, p."row"
), tbl AS (
    SELECT book_id, ordinal, string_agg('<tr>' || tds || '</tr>', '' ORDER BY "row") AS trs
    FROM tr GROUP BY book_id, ordinal
), markup AS (
    SELECT g.book_id, g.ordinal, g.n_rows,
           CASE WHEN g.page_break AND g.n_rows > 0 THEN '<h2 class="new-page">' ELSE '<h2>' END
           || replace(replace(replace(g.title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</h2>'
           || CASE WHEN g.n_rows > 0 THEN '<table>' || t.trs || '</table>' ELSE '<p>No data</p>' END AS html
    FROM g LEFT JOIN tbl t USING (book_id, ordinal)
)
, docs AS (SELECT book_id, string_agg(html, '' ORDER BY ordinal) AS body FROM markup GROUP BY book_id)
SELECT book_id, body, '<!DOCTYPE html><html><head><meta charset="utf-8"><title>Report</title><style>body{font-family:Helvetica,Arial,sans-serif;font-size:9pt;margin:24px}h2{font-size:12pt;margin:14px 0 6px 0}h2.new-page{page-break-before:always;break-before:page}table{width:600px;table-layout:fixed;border-collapse:collapse}td{border:1px solid #444;padding:2px 3px;vertical-align:top;overflow-wrap:anywhere;word-wrap:break-word;white-space:pre-wrap}p{font-style:italic;color:#555}</style></head><body>' || body || '</body></html>' AS html FROM docs
