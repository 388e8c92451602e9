-- First problem of each configured run and the checkpoint folder it would use.
WITH s AS (SELECT DISTINCT * FROM layouts),
t AS (SELECT *, count(*) OVER (PARTITION BY layout, title) AS title_count FROM s),
l AS (SELECT layout, bool_and(least(min_row, max_row, min_col, max_col) >= 1 AND min_row <= max_row
                              AND min_col <= max_col AND title_count = 1) AS all_valid
      FROM t GROUP BY layout),
m AS (SELECT j.*, l.all_valid,
        (j.layout IS NULL OR regexp_matches(j.layout, '^\s*$')) AS layout_missing,
        (j.source_path IS NULL OR regexp_matches(j.source_path, '^\s*$')) AS m_source,
        (j.dest_path IS NULL OR regexp_matches(j.dest_path, '^\s*$')) AS m_dest,
        (j.ledger_table IS NULL OR regexp_matches(j.ledger_table, '^\s*$')) AS m_ledger,
        (j.worksheet_name IS NULL OR regexp_matches(j.worksheet_name, '^\s*$')) AS m_sheet,
        (j.checkpoint_path IS NULL OR regexp_matches(j.checkpoint_path, '^\s*$')) AS m_cp
      FROM job_settings j LEFT JOIN l ON l.layout = j.layout),
p AS (SELECT run_name, checkpoint_path, dest_path, m_cp, m_dest,
        CASE WHEN m_source THEN 'missing source_path'
             WHEN m_dest THEN 'missing dest_path'
             WHEN m_ledger THEN 'missing ledger_table'
             WHEN m_sheet THEN 'missing worksheet_name'
             WHEN NOT layout_missing AND all_valid IS NULL THEN 'unknown layout'
             WHEN NOT layout_missing AND NOT all_valid THEN 'bad layout' END AS problem FROM m)
SELECT run_name, problem IS NULL AS valid, problem,
       CASE WHEN NOT m_cp THEN checkpoint_path WHEN NOT m_dest THEN dest_path || '/checkpoints' END AS checkpoint
FROM p
