WITH f AS (SELECT *, row_number() OVER (PARTITION BY period, employee_id ORDER BY loaded_at, source_row, source_file) AS rn FROM (SELECT *, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id FROM roster) WHERE employee_id > 0)
SELECT period, employee_id, job_title, coalesce((contains(upper(job_title), 'DIRETOR') OR contains(upper(job_title), 'DIRECTOR') OR contains(upper(job_title), 'CEO') OR contains(upper(job_title), 'CFO') OR contains(upper(job_title), 'CTO') OR contains(upper(job_title), 'COO') OR contains(upper(job_title), 'PRESIDENTE') OR contains(upper(job_title), 'VICE-PRESIDENTE') OR contains(upper(job_title), 'VP')), false) AS executive FROM f WHERE rn = 1
