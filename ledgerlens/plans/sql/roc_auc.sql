-- ROC area per detector on valid (ties count half), missing scores filled with the valid median.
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
d AS (SELECT detector, s, sum(target) AS pos, count(*) - sum(target) AS neg FROM f GROUP BY detector, s),
c AS (
    SELECT detector, pos, neg,
           coalesce(sum(neg) OVER (PARTITION BY detector ORDER BY s
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below_neg
    FROM d
),
t AS (SELECT detector, sum(pos) AS p, sum(neg) AS n, sum(pos * (below_neg + neg / 2.0)) AS num
      FROM c GROUP BY detector)
SELECT detector, CASE WHEN p = 0 OR n = 0 THEN NULL ELSE num / (p * n) END AS auroc FROM t
