-- Mean deferred (non-interest-bearing) balance over months 10 to 13, missing as 0, and its log1p.
WITH l AS (
    SELECT id, 'train' AS split, m10_current_non_interest_bearing_upb AS a, m11_current_non_interest_bearing_upb AS b,
           m12_current_non_interest_bearing_upb AS c, m13_current_non_interest_bearing_upb AS d FROM loans_train
    UNION ALL
    SELECT id, 'valid', m10_current_non_interest_bearing_upb, m11_current_non_interest_bearing_upb,
           m12_current_non_interest_bearing_upb, m13_current_non_interest_bearing_upb FROM loans_valid
    UNION ALL
    SELECT DISTINCT id, 'test', m10_current_non_interest_bearing_upb, m11_current_non_interest_bearing_upb,
           m12_current_non_interest_bearing_upb, m13_current_non_interest_bearing_upb FROM loans_test
),
m AS (
    SELECT id, split,
           (coalesce(CASE WHEN isnan(a) THEN NULL ELSE a END, 0) + coalesce(CASE WHEN isnan(b) THEN NULL ELSE b END, 0)
          + coalesce(CASE WHEN isnan(c) THEN NULL ELSE c END, 0) + coalesce(CASE WHEN isnan(d) THEN NULL ELSE d END, 0)) / 4.0
           AS irregularity
    FROM l
)
SELECT id, split, irregularity, ln(1 + irregularity) AS irregularity_log FROM m
