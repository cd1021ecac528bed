WITH r AS (
  SELECT *, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id FROM roster
), f AS (
  SELECT *, row_number() OVER (PARTITION BY period, employee_id ORDER BY loaded_at, source_row, source_file) AS rn FROM r WHERE employee_id > 0
), listed AS (
  SELECT DISTINCT period, TRY_CAST(trunc(TRY_CAST(regexp_replace(matricula, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS employee_id FROM exclusion_rows
  WHERE list_name IN ('on_leave','intern','apprentice','abroad')
), kept AS (
  SELECT f.* FROM f WHERE rn = 1 AND NOT coalesce((contains(upper(job_title), 'DIRETOR') OR contains(upper(job_title), 'DIRECTOR') OR contains(upper(job_title), 'CEO') OR contains(upper(job_title), 'CFO') OR contains(upper(job_title), 'CTO') OR contains(upper(job_title), 'COO') OR contains(upper(job_title), 'PRESIDENTE') OR contains(upper(job_title), 'VICE-PRESIDENTE') OR contains(upper(job_title), 'VP')), false)
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.period = f.period AND l.employee_id = f.employee_id)
), priced AS (
  SELECT period, employee_id, company, cost_center,
    CASE WHEN contains(union_text, 'RS') THEN 20 WHEN contains(union_text, 'RJ') THEN 21 ELSE 22 END AS paid_days,
    CASE WHEN contains(union_text, 'RS') THEN 28.88 WHEN contains(union_text, 'RJ') THEN 34.00 ELSE 35.00 END::DECIMAL(18,2) AS daily_rate,
    CASE WHEN contains(union_text, 'RS') THEN 'Rio Grande do Sul' WHEN contains(union_text, 'RJ') THEN 'Rio de Janeiro' ELSE 'Other' END AS state
  FROM kept
), money AS (
  SELECT *, (paid_days * daily_rate)::DECIMAL(18,2) AS total FROM priced
), flat AS (
  SELECT *, round(total * 0.80, 2)::DECIMAL(18,2) AS employer, (total - round(total * 0.80, 2))::DECIMAL(18,2) AS employee FROM money
)
, b AS (SELECT period, CASE WHEN total <= 200 THEN '<=200' WHEN total <= 400 THEN '<=400' WHEN total <= 600 THEN '<=600'
  WHEN total <= 800 THEN '<=800' ELSE '>800' END AS band FROM flat)
SELECT p.period, bands.band, count(b.band) AS payouts
FROM (SELECT DISTINCT period FROM roster) p CROSS JOIN (VALUES ('<=200'), ('<=400'), ('<=600'), ('<=800'), ('>800')) bands(band)
LEFT JOIN b ON b.period = p.period AND b.band = bands.band GROUP BY p.period, bands.band
