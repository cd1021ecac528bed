WITH p AS (SELECT period, regexp_replace(union_text, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS union_text, TRY_CAST(trunc(TRY_CAST(regexp_replace(working_days, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER) AS working_days, source_row FROM union_days),
l AS (SELECT *, row_number() OVER (PARTITION BY period, union_text ORDER BY source_row DESC) AS rn FROM p
      WHERE working_days IS NOT NULL AND coalesce(upper(union_text) <> 'SINDICADO', true))
SELECT period, union_text, working_days FROM l WHERE rn = 1
