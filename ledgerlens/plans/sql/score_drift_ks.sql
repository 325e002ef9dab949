-- Two-sample Kolmogorov-Smirnov distance between valid and test scores per detector, with the
-- asymptotic two-sided p-value Q(sqrt(m) * D), m = |A||B|/(|A|+|B|).
WITH s AS (SELECT DISTINCT * FROM detector_scores),
u AS (
    SELECT split, 'amort' AS detector, amort AS x FROM s
    UNION ALL SELECT split, 'cohort_lof', cohort_lof FROM s
    UNION ALL SELECT split, 'rp_lof', rp_lof FROM s
    UNION ALL SELECT split, 'ocsvm', ocsvm FROM s
    UNION ALL SELECT split, 'rfod_temporal', rfod_temporal FROM s
    UNION ALL SELECT split, 'rfod_temporal_topq', rfod_temporal_topq FROM s
),
v AS (SELECT * FROM u WHERE split IN ('valid', 'test') AND x IS NOT NULL AND NOT isnan(x)),
dets AS (SELECT unnest(['amort', 'cohort_lof', 'rp_lof', 'ocsvm', 'rfod_temporal', 'rfod_temporal_topq']) AS detector),
n AS (
    SELECT dets.detector,
           CAST(count_if(v.split = 'valid') AS BIGINT) AS na,
           CAST(count_if(v.split = 'test') AS BIGINT) AS nb
    FROM dets LEFT JOIN v ON v.detector = dets.detector GROUP BY dets.detector
),
d AS (
    SELECT detector, x, count_if(split = 'valid') AS ca, count_if(split = 'test') AS cb
    FROM v GROUP BY detector, x
),
c AS (
    SELECT detector,
           sum(ca) OVER (PARTITION BY detector ORDER BY x) AS fa,
           sum(cb) OVER (PARTITION BY detector ORDER BY x) AS fb
    FROM d
),
st AS (
    SELECT c.detector, max(abs(c.fa / n.na - c.fb / n.nb)) AS statistic
    FROM c JOIN n USING (detector) WHERE n.na > 0 AND n.nb > 0 GROUP BY c.detector
),
t AS (SELECT st.detector, st.statistic, sqrt(n.na * n.nb / (n.na + n.nb)) * st.statistic AS t
      FROM st JOIN n USING (detector)),
q AS (
    SELECT detector, 2 * sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * t * t)) AS p
    FROM t CROSS JOIN range(1, 101) AS r(j) GROUP BY detector
)
SELECT n.detector, n.na AS n_valid, n.nb AS n_test, t.statistic,
       CASE WHEN t.statistic IS NULL THEN NULL ELSE least(greatest(q.p, 0.0), 1.0) END AS p_value
FROM n LEFT JOIN t USING (detector) LEFT JOIN q USING (detector)
