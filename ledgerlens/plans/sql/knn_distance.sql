-- Distance from each valid and test loan to its k-th nearest train loan (k = 5, 10, 20, 30, capped at the
-- train size), over the robust-scaled four-field credit vector with train-median filling.
WITH l AS (
    SELECT id, 'train' AS split, credit_score AS a, original_dti AS b, original_ltv AS c,
           original_interest_rate AS d FROM loans_train
    UNION ALL
    SELECT id, 'valid', credit_score, original_dti, original_ltv, original_interest_rate FROM loans_valid
    UNION ALL
    SELECT DISTINCT id, 'test', credit_score, original_dti, original_ltv, original_interest_rate FROM loans_test
),
c AS (
    SELECT id, split,
           CASE WHEN a = 9999 OR isnan(a) THEN NULL ELSE a END AS a,
           CASE WHEN b = 999 OR isnan(b) THEN NULL ELSE b END AS b,
           CASE WHEN c = 999 OR isnan(c) THEN NULL ELSE c END AS c,
           CASE WHEN d = 999 OR isnan(d) THEN NULL ELSE d END AS d
    FROM l
),
fill AS (
    SELECT coalesce(median(a), 0) AS fa, coalesce(median(b), 0) AS fb,
           coalesce(median(c), 0) AS fc, coalesce(median(d), 0) AS fd
    FROM c WHERE split = 'train'
),
f AS (
    SELECT id, split, coalesce(a, fa) AS a, coalesce(b, fb) AS b, coalesce(c, fc) AS c, coalesce(d, fd) AS d
    FROM c CROSS JOIN fill
),
st AS (
    SELECT quantile_cont(a, 0.5) AS ma, quantile_cont(a, 0.75) - quantile_cont(a, 0.25) AS ia,
           quantile_cont(b, 0.5) AS mb, quantile_cont(b, 0.75) - quantile_cont(b, 0.25) AS ib,
           quantile_cont(c, 0.5) AS mc, quantile_cont(c, 0.75) - quantile_cont(c, 0.25) AS ic,
           quantile_cont(d, 0.5) AS md, quantile_cont(d, 0.75) - quantile_cont(d, 0.25) AS id_
    FROM f WHERE split = 'train'
),
v AS (
    SELECT id, split,
           (a - ma) / CASE WHEN ia = 0 THEN 1 ELSE ia END AS a,
           (b - mb) / CASE WHEN ib = 0 THEN 1 ELSE ib END AS b,
           (c - mc) / CASE WHEN ic = 0 THEN 1 ELSE ic END AS c,
           (d - md) / CASE WHEN id_ = 0 THEN 1 ELSE id_ END AS d
    FROM f CROSS JOIN st
),
q AS (SELECT * FROM v WHERE split IN ('valid', 'test')),
t AS (SELECT * FROM v WHERE split = 'train'),
n AS (SELECT count(*) AS n FROM t),
dist AS (
    SELECT q.id, q.split,
           row_number() OVER (PARTITION BY q.id ORDER BY
               sqrt((q.a - t.a) ^ 2 + (q.b - t.b) ^ 2 + (q.c - t.c) ^ 2 + (q.d - t.d) ^ 2), t.id) AS rk,
           sqrt((q.a - t.a) ^ 2 + (q.b - t.b) ^ 2 + (q.c - t.c) ^ 2 + (q.d - t.d) ^ 2) AS dist
    FROM q CROSS JOIN t
),
ks AS (SELECT unnest([5, 10, 20, 30]) AS k)
SELECT dist.id, dist.split, CAST(ks.k AS INTEGER) AS k, dist.dist AS score
FROM dist CROSS JOIN ks CROSS JOIN n
WHERE dist.rk = least(ks.k, n.n)
