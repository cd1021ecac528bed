WITH x AS (SELECT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, list_name,
  CASE list_name WHEN 'on_leave' THEN 1 WHEN 'intern' THEN 2 WHEN 'apprentice' THEN 3 WHEN 'abroad' THEN 4 END AS pr FROM exclusion_rows)
SELECT period, employee_id, CASE min(pr) WHEN 1 THEN 'on_leave' WHEN 2 THEN 'intern' WHEN 3 THEN 'apprentice' ELSE 'abroad' END AS reason,
  count(DISTINCT list_name)::INTEGER AS lists FROM x WHERE employee_id > 0 AND pr IS NOT NULL GROUP BY period, employee_id
