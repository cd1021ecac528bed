SELECT period AS period, 'duplicate_key' AS kind, employee_id AS employee_id, 'roster' AS table_name, 'employee_id' AS field, CAST(n AS VARCHAR) AS value, 'high' AS severity, true AS fixable, 'keep the first row' AS suggestion, format('roster: employee {} appears on {} rows', employee_id, n) AS description FROM (SELECT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, count(*) AS n FROM roster WHERE TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) UNION ALL SELECT period AS period, 'duplicate_key' AS kind, employee_id AS employee_id, 'vacation_rows' AS table_name, 'employee_id' AS field, CAST(n AS VARCHAR) AS value, 'high' AS severity, true AS fixable, 'keep the first row' AS suggestion, format('vacation_rows: employee {} appears on {} rows', employee_id, n) AS description FROM (SELECT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, count(*) AS n FROM vacation_rows WHERE TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) UNION ALL SELECT period AS period, 'duplicate_key' AS kind, employee_id AS employee_id, 'leavers' AS table_name, 'employee_id' AS field, CAST(n AS VARCHAR) AS value, 'high' AS severity, true AS fixable, 'keep the first row' AS suggestion, format('leavers: employee {} appears on {} rows', employee_id, n) AS description FROM (SELECT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, count(*) AS n FROM leavers WHERE TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) UNION ALL SELECT period AS period, 'duplicate_key' AS kind, employee_id AS employee_id, 'new_hires' AS table_name, 'employee_id' AS field, CAST(n AS VARCHAR) AS value, 'high' AS severity, true AS fixable, 'keep the first row' AS suggestion, format('new_hires: employee {} appears on {} rows', employee_id, n) AS description FROM (SELECT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, count(*) AS n FROM new_hires WHERE TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
