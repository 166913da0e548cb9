-- Monthly risk series for 2022-01 to 2024-12 filled linearly between anchors, flat beyond, rounded to 2 places.
WITH a AS (SELECT DISTINCT series, year * 12 + month AS t, value FROM rate_anchors WHERE value IS NOT NULL),
s AS (SELECT DISTINCT series FROM a),
m AS (SELECT unnest(range(2022 * 12 + 1, 2024 * 12 + 13)) AS t),
g AS (SELECT s.series, m.t,
             (SELECT arg_max(struct_pack(t := a.t, v := a.value), a.t) FROM a WHERE a.series = s.series AND a.t <= m.t) AS p,
             (SELECT arg_min(struct_pack(t := a.t, v := a.value), a.t) FROM a WHERE a.series = s.series AND a.t >= m.t) AS n
      FROM s CROSS JOIN m),
v AS (SELECT series, t,
             CASE WHEN p IS NULL THEN ROUND(n.v, 2)
                  WHEN n IS NULL OR p.t = n.t THEN ROUND(p.v, 2)
                  ELSE CAST((CASE WHEN (p.v * (n.t - p.t) + (t - p.t) * (n.v - p.v)) < 0 THEN -1 ELSE 1 END)
                       * ((2 * abs(CAST((p.v * (n.t - p.t) + (t - p.t) * (n.v - p.v)) * 100 AS HUGEINT)) + (n.t - p.t))
                          // (2 * (n.t - p.t))) AS DECIMAL(38, 0)) / 100 END AS val
      FROM g)
SELECT CAST((m.t - 1) // 12 AS INTEGER) AS year, CAST((m.t - 1) % 12 + 1 AS INTEGER) AS month,
       CAST(max(val) FILTER (WHERE series = 'gnpa_pct') AS DOUBLE) AS gnpa_pct,
       CAST(max(val) FILTER (WHERE series = 'cost_of_funds') AS DOUBLE) AS cost_of_funds,
       CAST(max(val) FILTER (WHERE series = 'car_pct') AS DOUBLE) AS car_pct,
       CAST(max(val) FILTER (WHERE series = 'pcr_pct') AS DOUBLE) AS pcr_pct
FROM m LEFT JOIN v ON v.t = m.t
GROUP BY m.t
ORDER BY m.t
