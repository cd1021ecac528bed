WITH rates AS (SELECT regexp_replace(state_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS state, regexp_replace(daily_rate, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS rate_text FROM union_rates),
rate_rows AS (SELECT state, rate_text, TRY_CAST(rate_text AS DECIMAL(38,10)) AS rate FROM rates),
vac AS (SELECT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id,
               TRY_CAST(trunc(TRY_CAST(regexp_replace(vacation_days, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS days,
               coalesce(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(situation, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true)
                 AND coalesce(regexp_replace(vacation_days, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AS empty_row
        FROM vacation_rows)
SELECT CAST(NULL AS VARCHAR) AS period, 'non_positive_rate' AS kind, CAST(NULL AS BIGINT) AS employee_id, 'union_rates' AS table_name,
       'daily_rate' AS field, state AS value, 'high' AS severity, true AS fixable, 'replace with the default daily rate' AS suggestion,
       printf('union_rates: rate %s of %s is not positive', rate_text, state) AS description
FROM rate_rows WHERE rate <= 0
UNION ALL
SELECT period, 'vacation_out_of_range', employee_id, 'vacation_rows', 'vacation_days', CAST(days AS VARCHAR), 'medium', true,
       'cap vacation days to the allowed range', printf('vacation_rows: employee %d has %d vacation days', employee_id, days)
FROM vac WHERE NOT empty_row AND employee_id IS NOT NULL AND (days < 0 OR days > 30)
