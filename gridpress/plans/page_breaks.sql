-- Sections that start a new page when their grid has rows.
SELECT DISTINCT layout, ordinal, title, coalesce(page_break, false) AS breaks_if_rows FROM layouts
