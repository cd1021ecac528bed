WITH found AS (SELECT period, source_file FROM roster UNION ALL SELECT period, source_file FROM vacation_rows UNION ALL SELECT period, source_file FROM leavers UNION ALL SELECT period, source_file FROM new_hires UNION ALL SELECT period, source_file FROM exclusion_rows),
named AS (SELECT period, source_file, regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '_v2(\.xlsx)$', '\1') AS file_name FROM found),
counts AS (SELECT period, file_name, count(DISTINCT source_file) AS files, count(*) AS rows FROM named GROUP BY ALL),
grid AS (SELECT p.period, e.file_name FROM (SELECT DISTINCT period FROM found) p,
         (VALUES ('ATIVOS.xlsx'), ('FERIAS.xlsx'), ('DESLIGADOS.xlsx'), ('ADMISSAO.xlsx'), ('AFASTAMENTOS.xlsx'), ('ESTAGIO.xlsx'), ('APRENDIZ.xlsx'), ('EXTERIOR.xlsx')) e(file_name))
SELECT coalesce(g.period, c.period) AS period, coalesce(g.file_name, c.file_name) AS file_name,
  CASE WHEN c.files IS NULL THEN 'missing' WHEN g.file_name IS NOT NULL THEN 'present' ELSE 'unexpected' END AS status,
  coalesce(c.files, 0) AS files, coalesce(c.rows, 0) AS rows
FROM grid g FULL OUTER JOIN counts c ON g.period = c.period AND g.file_name = c.file_name
