WITH active AS (SELECT DISTINCT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id FROM roster WHERE NOT (coalesce(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(company, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(job_title, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(situation, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(full_name, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(cost_center, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true))),
tags AS (SELECT DISTINCT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, 'terminated' AS tag FROM leavers WHERE NOT (coalesce(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(notice, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true))
        UNION SELECT DISTINCT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, list_name AS tag FROM exclusion_rows WHERE NOT (coalesce(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(detail, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(amount, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true)) AND list_name IN ('on_leave', 'intern', 'apprentice')),
flags AS (SELECT t.period, t.employee_id, bool_or(tag = 'terminated') AS terminated, bool_or(tag = 'on_leave') AS on_leave,
                 bool_or(tag = 'intern') AS intern, bool_or(tag = 'apprentice') AS apprentice
          FROM tags t JOIN active a ON a.period = t.period AND a.employee_id = t.employee_id
          WHERE t.employee_id IS NOT NULL GROUP BY ALL)
SELECT period, 'active_and_terminated' AS kind, employee_id, 'roster' AS table_name, 'employee_id' AS field, 'leavers' AS value,
       'critical' AS severity, true AS fixable, 'remove from the active roster' AS suggestion,
       printf('roster: employee %d is active and terminated', employee_id) AS description
FROM flags WHERE terminated
UNION ALL
SELECT period, 'active_and_on_leave', employee_id, 'roster', 'employee_id', 'on_leave', 'high', true, 'remove from the active roster',
       printf('roster: employee %d is active and on leave', employee_id)
FROM flags WHERE on_leave
UNION ALL
SELECT period, 'active_and_on_leave', employee_id, 'roster', 'employee_id', CASE WHEN intern THEN 'intern' ELSE 'apprentice' END,
       'high', true, 'remove from the active roster',
       printf('roster: employee %d is active and listed as %s', employee_id, CASE WHEN intern THEN 'intern' ELSE 'apprentice' END)
FROM flags WHERE intern OR apprentice
