SELECT 'leavers' AS table_name, source_file, source_row, termination_date AS raw, coalesce(CASE WHEN regexp_matches(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{1,9}$') THEN DATE '1899-12-30' + TRY_CAST(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END, TRY_CAST(nullif(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).y, '') || '-' || regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).m || '-' || regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).d AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(termination_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') AS DATE)) AS parsed FROM leavers UNION ALL SELECT 'new_hires', source_file, source_row, hire_date, coalesce(CASE WHEN regexp_matches(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[0-9]{1,9}$') THEN DATE '1899-12-30' + TRY_CAST(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END, TRY_CAST(nullif(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).y, '') || '-' || regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).m || '-' || regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T][0-9:.]+)?$', ['y','m','d']).d AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') AS DATE), TRY_CAST(nullif(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).y, '') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).b, 2, '0') || '-' || lpad(regexp_extract(regexp_replace(hire_date, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['a','b','y']).a, 2, '0') AS DATE)) FROM new_hires
