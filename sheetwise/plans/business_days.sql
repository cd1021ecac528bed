WITH windows AS (SELECT DISTINCT period, CAST(CAST(period || '-15' AS DATE) - INTERVAL 1 MONTH AS DATE) AS period_start,
                               CAST(period || '-15' AS DATE) AS period_end FROM roster),
regions AS (SELECT DISTINCT regexp_replace(region, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS region FROM holidays WHERE region IS NOT NULL UNION SELECT NULL),
hol AS (SELECT DISTINCT day, regexp_replace(region, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS region FROM holidays),
days AS (SELECT w.period, CAST(g.d AS DATE) AS day FROM windows w,
         LATERAL generate_series(CAST(w.period_start AS TIMESTAMP), CAST(w.period_end AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY) g(d))
SELECT w.period, r.region, CAST(datediff('day', w.period_start, w.period_end) AS INTEGER) AS calendar_days,
       CAST((SELECT count(*) FROM days d WHERE d.period = w.period AND isodow(d.day) <= 5
              AND NOT EXISTS (SELECT 1 FROM hol h WHERE h.day = d.day AND (h.region IS NULL OR h.region = r.region))) AS INTEGER) AS business_days
FROM windows w CROSS JOIN regions r
