WITH p AS (SELECT regexp_replace(state_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS state, TRY_CAST(regexp_replace(daily_rate, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) AS rate, source_row FROM union_rates),
l AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY source_row DESC) AS rn FROM p WHERE rate IS NOT NULL)
SELECT state, round(CASE WHEN rate <= 0 THEN 35.00 ELSE rate END, 2)::DECIMAL(18,2) AS daily_rate, rate <= 0 AS repaired FROM l WHERE rn = 1
