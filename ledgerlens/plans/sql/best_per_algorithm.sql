-- Best run per detector family of the baseline run table, ranked by that run's average precision.
WITH r AS (SELECT DISTINCT * FROM baseline_runs WHERE auprc IS NOT NULL),
f AS (SELECT trim(split_part(model, '(', 1)) AS family, * FROM r),
b AS (
    SELECT *, row_number() OVER (PARTITION BY family
        ORDER BY auprc DESC, auroc DESC NULLS LAST, time_seconds ASC NULLS LAST, model, config) AS pos
    FROM f
),
best AS (SELECT * FROM b WHERE pos = 1)
SELECT family, model, config, scaler, auprc, auroc, f1,
       CAST(row_number() OVER (ORDER BY auprc DESC, family) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY auprc DESC, family) <= 5 AS top5
FROM best
