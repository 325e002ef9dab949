-- Five static risk ratios after the credit score, DTI and LTV sentinel codes become NULL.
WITH l AS (
    SELECT id, 'train' AS split, credit_score, original_dti, original_ltv, original_upb, original_interest_rate,
           original_loan_term FROM loans_train
    UNION ALL
    SELECT id, 'valid', credit_score, original_dti, original_ltv, original_upb, original_interest_rate,
           original_loan_term FROM loans_valid
    UNION ALL
    SELECT DISTINCT id, 'test', credit_score, original_dti, original_ltv, original_upb, original_interest_rate,
           original_loan_term FROM loans_test
),
c AS (
    SELECT id, split,
           CASE WHEN credit_score = 9999 OR isnan(credit_score) THEN NULL ELSE credit_score END AS cs,
           CASE WHEN original_dti = 999 OR isnan(original_dti) THEN NULL ELSE original_dti END AS dti,
           CASE WHEN original_ltv = 999 OR isnan(original_ltv) THEN NULL ELSE original_ltv END AS ltv,
           CASE WHEN isnan(original_upb) THEN NULL ELSE original_upb END AS upb,
           CASE WHEN isnan(original_interest_rate) THEN NULL ELSE original_interest_rate END AS rate,
           CASE WHEN isnan(original_loan_term) THEN NULL ELSE original_loan_term END AS term
    FROM l
)
SELECT id, split,
       cs / (abs(ltv) + 1) AS feat_credit_ltv_ratio,
       dti / (abs(ltv) + 1) AS feat_dti_ltv_ratio,
       upb / (abs(ltv) + 1) AS feat_upb_ltv_ratio,
       upb * rate / 1200 AS feat_payment_burden,
       rate / (abs(term) + 1) AS feat_rate_to_term
FROM c
