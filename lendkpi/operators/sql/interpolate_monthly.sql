-- Every month of 2022-01 to 2024-12 per anchored series, linear between anchors and flat beyond them.
WITH a AS (SELECT DISTINCT series, year * 12 + month AS t, value FROM rate_anchors WHERE value IS NOT NULL),
s AS (SELECT DISTINCT series FROM a),
m AS (SELECT unnest(range(2022 * 12 + 1, 2024 * 12 + 13)) AS t),
g AS (SELECT s.series, m.t,
             (SELECT arg_max(struct_pack(t := a.t, v := a.value), a.t) FROM a WHERE a.series = s.series AND a.t <= m.t) AS p,
             (SELECT arg_min(struct_pack(t := a.t, v := a.value), a.t) FROM a WHERE a.series = s.series AND a.t >= m.t) AS n
      FROM s CROSS JOIN m)
SELECT series, CAST((t - 1) // 12 AS INTEGER) AS year, CAST((t - 1) % 12 + 1 AS INTEGER) AS month,
       CASE WHEN p IS NULL THEN CAST(n.v AS DOUBLE)
            WHEN n IS NULL OR p.t = n.t THEN CAST(p.v AS DOUBLE)
            ELSE CAST(p.v AS DOUBLE) + CAST((t - p.t) * (n.v - p.v) AS DOUBLE) / CAST(n.t - p.t AS DOUBLE) END AS value
FROM g
ORDER BY series, year, month
