WITH 
keys AS (SELECT DISTINCT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id FROM roster WHERE TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) > 0),
h AS (SELECT period, employee_id, hd FROM (SELECT *, row_number() OVER (PARTITION BY period, employee_id ORDER BY loaded_at, source_row, source_file) AS rn FROM (SELECT *, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, coalesce(CASE WHEN regexp_matches(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{1,9}$') THEN DATE '1899-12-30' + TRY_CAST(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END, TRY_CAST(nullif(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).y, '') || '-' || regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).m || '-' || regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).d AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') AS DATE)) AS hd FROM new_hires) WHERE employee_id > 0) WHERE rn = 1),
t AS (SELECT period, employee_id, td FROM (SELECT *, row_number() OVER (PARTITION BY period, employee_id ORDER BY loaded_at, source_row, source_file) AS rn FROM (SELECT *, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id, coalesce(CASE WHEN regexp_matches(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{1,9}$') THEN DATE '1899-12-30' + TRY_CAST(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END, TRY_CAST(nullif(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).y, '') || '-' || regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).m || '-' || regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).d AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') AS DATE)) AS td FROM leavers) WHERE employee_id > 0) WHERE rn = 1),
w AS (SELECT k.period, k.employee_id, h.hd, t.td, (strptime(k.period || '-15', '%Y-%m-%d')::DATE - INTERVAL 1 MONTH)::DATE AS ps,
      strptime(k.period || '-15', '%Y-%m-%d')::DATE AS pe FROM keys k LEFT JOIN h USING (period, employee_id) LEFT JOIN t USING (period, employee_id)),
span AS (SELECT period, employee_id, CASE WHEN coalesce(hd > ps, false) THEN hd ELSE ps END AS start,
      CASE WHEN coalesce(td < pe, false) THEN td ELSE pe END AS "end", coalesce(hd > ps, false) OR coalesce(td < pe, false) AS prorated FROM w)
SELECT period, employee_id, start, "end", ("end" - start)::INTEGER AS span, prorated FROM span
