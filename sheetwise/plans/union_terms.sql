WITH f AS (SELECT *, row_number() OVER (PARTITION BY period, employee_id ORDER BY loaded_at, source_row, source_file) AS rn FROM (SELECT *, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id FROM roster) WHERE employee_id > 0),
c AS (SELECT period, employee_id, CASE WHEN contains(coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO'), 'SINDPD SP') THEN 'SINDPD SP' WHEN contains(coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO'), 'SINDPD RJ') THEN 'SINDPD RJ' WHEN contains(coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO'), 'SINDPPD RS') THEN 'SINDPPD RS' WHEN contains(coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO'), 'SITEPD PR') THEN 'SITEPD PR' END AS code, CASE WHEN contains(coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO'), 'SINDPD SP') THEN 'São Paulo' WHEN contains(coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO'), 'SINDPD RJ') THEN 'Rio de Janeiro' WHEN contains(coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO'), 'SINDPPD RS') THEN 'Rio Grande do Sul' WHEN contains(coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO'), 'SITEPD PR') THEN 'Paraná' END AS state FROM f WHERE rn = 1),
rates AS (
WITH p AS (SELECT regexp_replace(state_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS state, TRY_CAST(regexp_replace(daily_rate, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)) AS rate, source_row FROM union_rates),
l AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY source_row DESC) AS rn FROM p WHERE rate IS NOT NULL)
SELECT state, round(CASE WHEN rate <= 0 THEN 35.00 ELSE rate END, 2)::DECIMAL(18,2) AS daily_rate, rate <= 0 AS repaired FROM l WHERE rn = 1),
d AS (SELECT period, regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ut, TRY_CAST(trunc(TRY_CAST(regexp_replace(working_days, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS wd, source_row FROM union_days),
cd AS (SELECT period, code, wd FROM (SELECT d.period, k.code, d.wd, row_number() OVER (PARTITION BY d.period, k.code ORDER BY d.source_row DESC) AS rn
       FROM d JOIN (VALUES ('SINDPD SP'), ('SINDPD RJ'), ('SINDPPD RS'), ('SITEPD PR')) k(code) ON contains(d.ut, k.code)
       WHERE d.wd IS NOT NULL AND coalesce(upper(d.ut) <> 'SINDICADO', true)) WHERE rn = 1),
j AS (SELECT c.*, r.daily_rate, cd.wd FROM c LEFT JOIN rates r ON r.state = c.state LEFT JOIN cd ON cd.period = c.period AND cd.code = c.code)
SELECT period, employee_id, code,
  CASE WHEN code IS NULL OR daily_rate IS NULL OR wd IS NULL THEN NULL ELSE state END AS state,
  CASE WHEN code IS NULL OR daily_rate IS NULL OR wd IS NULL THEN NULL ELSE daily_rate END::DECIMAL(18,2) AS daily_rate,
  CASE WHEN code IS NULL OR daily_rate IS NULL OR wd IS NULL THEN NULL ELSE wd END::INTEGER AS union_days,
  (code IS NULL OR daily_rate IS NULL OR wd IS NULL) AS no_union FROM j
