SELECT source_file, source_row, vacation_days AS raw, coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(vacation_days, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS INTEGER), 0) AS vacation_days FROM vacation_rows
