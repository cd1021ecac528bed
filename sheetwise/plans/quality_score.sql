WITH f AS (SELECT count(matricula) > count(DISTINCT matricula) AS rep, coalesce(bool_or(source_file IS NULL OR source_row IS NULL OR loaded_at IS NULL OR period IS NULL OR matricula IS NULL OR company IS NULL OR job_title IS NULL OR situation IS NULL OR union_text IS NULL OR full_name IS NULL OR cost_center IS NULL), false) AS nul FROM roster UNION ALL SELECT count(matricula) > count(DISTINCT matricula) AS rep, coalesce(bool_or(source_file IS NULL OR source_row IS NULL OR loaded_at IS NULL OR period IS NULL OR matricula IS NULL OR situation IS NULL OR vacation_days IS NULL), false) AS nul FROM vacation_rows UNION ALL SELECT count(matricula) > count(DISTINCT matricula) AS rep, coalesce(bool_or(source_file IS NULL OR source_row IS NULL OR loaded_at IS NULL OR period IS NULL OR matricula IS NULL OR termination_date IS NULL OR notice IS NULL), false) AS nul FROM leavers UNION ALL SELECT count(matricula) > count(DISTINCT matricula) AS rep, coalesce(bool_or(source_file IS NULL OR source_row IS NULL OR loaded_at IS NULL OR period IS NULL OR matricula IS NULL OR hire_date IS NULL OR job_title IS NULL OR full_name IS NULL OR cost_center IS NULL), false) AS nul FROM new_hires UNION ALL SELECT count(matricula) > count(DISTINCT matricula) AS rep, coalesce(bool_or(source_file IS NULL OR source_row IS NULL OR loaded_at IS NULL OR period IS NULL OR list_name IS NULL OR matricula IS NULL OR detail IS NULL OR amount IS NULL), false) AS nul FROM exclusion_rows UNION ALL SELECT count(state_text) > count(DISTINCT state_text) AS rep, coalesce(bool_or(source_file IS NULL OR source_row IS NULL OR loaded_at IS NULL OR state_text IS NULL OR daily_rate IS NULL), false) AS nul FROM union_rates UNION ALL SELECT count(union_text) > count(DISTINCT union_text) AS rep, coalesce(bool_or(source_file IS NULL OR source_row IS NULL OR loaded_at IS NULL OR period IS NULL OR union_text IS NULL OR working_days IS NULL), false) AS nul FROM union_days), c AS (SELECT count(*) FILTER (WHERE rep) AS r, count(*) FILTER (WHERE nul) AS n FROM f)
SELECT 'base' AS variant, greatest(0, 100 - 10 * r - 2 * n)::INTEGER AS score, r::INTEGER AS tables_with_repeats, n::INTEGER AS tables_with_nulls,
  greatest(0, 100 - 10 * r - 2 * n) > 30 AS proceed FROM c
UNION ALL SELECT 'strict', greatest(0, 100 - 10 * r - 5 * n)::INTEGER, r::INTEGER, n::INTEGER, greatest(0, 100 - 10 * r - 5 * n) > 30 FROM c
