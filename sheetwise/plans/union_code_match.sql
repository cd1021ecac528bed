WITH t AS (SELECT coalesce(nullif(regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'NAO INFORMADO') AS union_text FROM roster)
SELECT union_text, CASE WHEN contains(union_text, 'SINDPD SP') THEN 'SINDPD SP' WHEN contains(union_text, 'SINDPD RJ') THEN 'SINDPD RJ' WHEN contains(union_text, 'SINDPPD RS') THEN 'SINDPPD RS' WHEN contains(union_text, 'SITEPD PR') THEN 'SITEPD PR' END AS code, CASE WHEN contains(union_text, 'SINDPD SP') THEN 'São Paulo' WHEN contains(union_text, 'SINDPD RJ') THEN 'Rio de Janeiro' WHEN contains(union_text, 'SINDPPD RS') THEN 'Rio Grande do Sul' WHEN contains(union_text, 'SITEPD PR') THEN 'Paraná' END AS state, count(*) AS rows FROM t GROUP BY union_text
