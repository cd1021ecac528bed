WITH parsed_all AS (SELECT 'leavers' AS table_name, source_file, source_row, termination_date AS raw, coalesce(CASE WHEN regexp_matches(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{1,9}$') THEN DATE '1899-12-30' + TRY_CAST(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END, TRY_CAST(nullif(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).y, '') || '-' || regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).m || '-' || regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).d AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') AS DATE)) AS parsed FROM leavers UNION ALL SELECT 'new_hires', source_file, source_row, hire_date, coalesce(CASE WHEN regexp_matches(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{1,9}$') THEN DATE '1899-12-30' + TRY_CAST(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END, TRY_CAST(nullif(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).y, '') || '-' || regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).m || '-' || regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).d AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') AS DATE)) FROM new_hires),
parsed AS (SELECT table_name, source_file, source_row, any_value(parsed) AS d FROM parsed_all GROUP BY ALL),
rows AS (
  SELECT 'leavers' AS table_name, 'termination_date' AS field, l.period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, l.termination_date AS raw, p.d,
         coalesce(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(notice, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AS empty_row
  FROM leavers l JOIN parsed p ON p.table_name = 'leavers' AND p.source_file = l.source_file AND p.source_row = l.source_row
  UNION ALL
  SELECT 'new_hires', 'hire_date', h.period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT), h.hire_date, p.d,
         coalesce(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(job_title, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(full_name, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(cost_center, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true)
  FROM new_hires h JOIN parsed p ON p.table_name = 'new_hires' AND p.source_file = h.source_file AND p.source_row = h.source_row),
kept AS (SELECT *, coalesce(strftime(d, '%Y-%m-%d'), raw) AS value, CAST(period || '-01' AS DATE) AS month_start
         FROM rows WHERE NOT empty_row AND employee_id IS NOT NULL)
SELECT period, CASE WHEN table_name = 'leavers' THEN 'termination_undated' ELSE 'hire_undated' END AS kind, employee_id, table_name, field,
       value, 'critical' AS severity, false AS fixable, 'fill in ' || field AS suggestion,
       printf('%s: employee %d has no readable %s', table_name, employee_id, field) AS description
FROM kept WHERE d IS NULL
UNION ALL
SELECT period, 'future_date', employee_id, table_name, field, value, 'high', true, 'check the year of the date',
       printf('%s: employee %d has %s %s far in the future', table_name, employee_id, field, value)
FROM kept WHERE d > month_start + INTERVAL 365 DAY
UNION ALL
SELECT period, 'invalid_date', employee_id, table_name, field, value, 'medium', false, 'check the date',
       printf('%s: employee %d has %s %s before 2000-01-01', table_name, employee_id, field, value)
FROM kept WHERE table_name = 'leavers' AND d < DATE '2000-01-01'
