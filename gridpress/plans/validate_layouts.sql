-- First problem of every layout section, in check order.
WITH s AS (SELECT DISTINCT * FROM layouts),
t AS (SELECT *, count(*) OVER (PARTITION BY layout, title) AS title_count FROM s),
p AS (SELECT layout, ordinal,
        CASE WHEN least(min_row, max_row, min_col, max_col) < 1 THEN 'bound below 1'
             WHEN min_row > max_row THEN 'reversed rows'
             WHEN min_col > max_col THEN 'reversed columns'
             WHEN title_count > 1 THEN 'repeated title' END AS problem FROM t)
SELECT layout, ordinal, problem IS NULL AS valid, problem FROM p
