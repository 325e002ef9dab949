-- Average-precision statistics and mean run time per detector family.
WITH r AS (SELECT DISTINCT * FROM baseline_runs)
SELECT trim(split_part(model, '(', 1)) AS base_model,
       CAST(count(auprc) AS BIGINT) AS auprc_count,
       avg(auprc) AS auprc_mean,
       stddev_samp(auprc) AS auprc_std,
       min(auprc) AS auprc_min,
       max(auprc) AS auprc_max,
       avg(time_seconds) AS time_seconds_mean
FROM r
GROUP BY 1
