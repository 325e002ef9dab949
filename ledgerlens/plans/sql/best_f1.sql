-- Best F1 over all score thresholds per detector on valid, and the largest threshold reaching it.
WITH sm AS {{score_matrix}},
v AS (
    SELECT 'amort' AS detector, target, amort AS score FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'cohort_lof', target, cohort_lof FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'rp_lof', target, rp_lof FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'ocsvm', target, ocsvm FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'rfod_temporal', target, rfod_temporal FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'rfod_temporal_topq', target, rfod_temporal_topq FROM sm WHERE split = 'valid'
),
med AS (SELECT detector, coalesce(median(score), 0.0) AS med FROM v GROUP BY detector),
f AS (SELECT v.detector, v.target, coalesce(v.score, med.med) AS s FROM v JOIN med USING (detector)),
d AS (SELECT detector, s, sum(target) AS tp_at, count(*) AS n_at FROM f GROUP BY detector, s),
c AS (
    SELECT detector, s,
           sum(tp_at) OVER (PARTITION BY detector ORDER BY s DESC) AS tp,
           sum(n_at) OVER (PARTITION BY detector ORDER BY s DESC) AS n,
           sum(tp_at) OVER (PARTITION BY detector) AS p
    FROM d
),
g AS (
    SELECT detector, s, p,
           2 * (tp / n) * (tp / p) / ((tp / n) + (tp / p) + 1e-10) AS f1
    FROM c WHERE p > 0
),
best AS (
    SELECT detector, f1, s, row_number() OVER (PARTITION BY detector ORDER BY f1 DESC, s DESC) AS pos FROM g
),
dets AS (SELECT DISTINCT detector FROM v)
SELECT dets.detector, best.f1 AS best_f1, best.s AS threshold
FROM dets LEFT JOIN best ON best.detector = dets.detector AND best.pos = 1
