SELECT period, (strptime(period || '-15', '%Y-%m-%d')::DATE - INTERVAL 1 MONTH)::DATE AS period_start,
       strptime(period || '-15', '%Y-%m-%d')::DATE AS period_end,
       (strptime(period || '-15', '%Y-%m-%d')::DATE - (strptime(period || '-15', '%Y-%m-%d')::DATE - INTERVAL 1 MONTH)::DATE)::INTEGER AS calendar_days
FROM (SELECT DISTINCT period FROM roster)
