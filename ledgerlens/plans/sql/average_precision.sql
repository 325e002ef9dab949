-- Uninterpolated average precision per detector on valid, missing scores filled with the valid median.
WITH sm AS {{score_matrix}},
v AS (
    SELECT 'amort' AS detector, target, amort AS score FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'cohort_lof', target, cohort_lof FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'rp_lof', target, rp_lof FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'ocsvm', target, ocsvm FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'rfod_temporal', target, rfod_temporal FROM sm WHERE split = 'valid'
    UNION ALL SELECT 'rfod_temporal_topq', target, rfod_temporal_topq FROM sm WHERE split = 'valid'
),
med AS (SELECT detector, median(score) AS med, count(score) AS nn, CAST(sum(target) AS BIGINT) AS p
        FROM v GROUP BY detector),
f AS (SELECT v.detector, v.target, coalesce(v.score, med.med) AS s FROM v JOIN med USING (detector)),
d AS (SELECT detector, s, sum(target) AS tp_at, count(*) AS n_at FROM f GROUP BY detector, s),
c AS (
    SELECT detector, s, tp_at,
           sum(tp_at) OVER (PARTITION BY detector ORDER BY s DESC) AS tp,
           sum(n_at) OVER (PARTITION BY detector ORDER BY s DESC) AS n
    FROM d
),
ap AS (SELECT detector, sum(tp_at * (tp / n)) AS num FROM c GROUP BY detector)
SELECT med.detector, med.p AS positives,
       CASE WHEN med.p = 0 THEN NULL WHEN med.nn = 0 THEN 0.0 ELSE ap.num / med.p END AS auprc
FROM med JOIN ap USING (detector)
