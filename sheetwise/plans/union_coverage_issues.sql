WITH texts AS (SELECT DISTINCT period, coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO') AS union_text
               FROM roster WHERE NOT (coalesce(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(company, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(job_title, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(situation, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(full_name, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true) AND coalesce(regexp_replace(cost_center, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '', true)) AND TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) IS NOT NULL),
coded AS (SELECT x.period, x.union_text, min_by(c.code, c.pos) AS code, min_by(c.state, c.pos) AS state
          FROM texts x LEFT JOIN (VALUES (1, 'SINDPD SP', 'São Paulo'), (2, 'SINDPD RJ', 'Rio de Janeiro'), (3, 'SINDPPD RS', 'Rio Grande do Sul'), (4, 'SITEPD PR', 'Paraná')) c(pos, code, state) ON contains(x.union_text, c.code) GROUP BY ALL),
rate_states AS (SELECT DISTINCT regexp_replace(state_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS state FROM union_rates
                WHERE TRY_CAST(regexp_replace(daily_rate, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) IS NOT NULL),
day_rows AS (SELECT period, regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS union_text FROM union_days
             WHERE TRY_CAST(trunc(TRY_CAST(regexp_replace(working_days, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) IS NOT NULL
               AND coalesce(upper(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> 'SINDICADO', true)),
day_codes AS (SELECT DISTINCT d.period, c.code FROM day_rows d JOIN (VALUES (1, 'SINDPD SP', 'São Paulo'), (2, 'SINDPD RJ', 'Rio de Janeiro'), (3, 'SINDPPD RS', 'Rio Grande do Sul'), (4, 'SITEPD PR', 'Paraná')) c(pos, code, state) ON contains(d.union_text, c.code)),
checked AS (SELECT k.*, r.state IS NOT NULL AS has_rate, dc.code IS NOT NULL AS has_days FROM coded k
            LEFT JOIN rate_states r ON r.state = k.state
            LEFT JOIN day_codes dc ON dc.period = k.period AND dc.code = k.code)
SELECT period, 'union_without_rate' AS kind, CAST(NULL AS BIGINT) AS employee_id, 'roster' AS table_name, 'union_text' AS field,
       union_text AS value, 'high' AS severity, false AS fixable, 'map the union to a known code' AS suggestion,
       printf('roster: union %s has no known code', union_text) AS description
FROM checked WHERE code IS NULL
UNION ALL
SELECT period, 'union_without_days', NULL, 'roster', 'union_text', union_text, 'critical', false, 'map the union to a known code',
       printf('roster: union %s has no working days', union_text)
FROM checked WHERE code IS NULL
UNION ALL
SELECT period, 'union_without_rate', NULL, 'roster', 'union_text', union_text, 'critical', false, 'add a daily rate for the state',
       printf('roster: union %s has no daily rate for %s', union_text, state)
FROM checked WHERE code IS NOT NULL AND NOT has_rate
UNION ALL
SELECT period, 'union_without_days', NULL, 'roster', 'union_text', union_text, 'critical', false, 'add working days for the union',
       printf('roster: union %s has no working days in the period', union_text)
FROM checked WHERE code IS NOT NULL AND NOT has_days
