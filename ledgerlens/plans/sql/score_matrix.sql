-- Six detector scores lined up with each distinct loan; NaN and unmatched scores become NULL.
WITH l AS (
    SELECT id, 'train' AS split, target FROM loans_train
    UNION ALL SELECT id, 'valid', target FROM loans_valid
    UNION ALL SELECT DISTINCT id, 'test', CAST(NULL AS INTEGER) FROM loans_test
),
s AS (SELECT DISTINCT * FROM detector_scores)
SELECT l.id, l.split, l.target,
       CASE WHEN isnan(s.amort) THEN NULL ELSE s.amort END AS amort,
       CASE WHEN isnan(s.cohort_lof) THEN NULL ELSE s.cohort_lof END AS cohort_lof,
       CASE WHEN isnan(s.rp_lof) THEN NULL ELSE s.rp_lof END AS rp_lof,
       CASE WHEN isnan(s.ocsvm) THEN NULL ELSE s.ocsvm END AS ocsvm,
       CASE WHEN isnan(s.rfod_temporal) THEN NULL ELSE s.rfod_temporal END AS rfod_temporal,
       CASE WHEN isnan(s.rfod_temporal_topq) THEN NULL ELSE s.rfod_temporal_topq END AS rfod_temporal_topq
FROM l LEFT JOIN s ON s.loan_id = l.id AND s.split = l.split
