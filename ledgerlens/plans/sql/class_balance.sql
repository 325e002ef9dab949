-- Class balance per split; test rows are counted once per id and carry no label.
WITH l AS (
    SELECT 'train' AS split, target FROM loans_train
    UNION ALL SELECT 'valid', target FROM loans_valid
    UNION ALL SELECT 'test', CAST(NULL AS INTEGER) FROM (SELECT DISTINCT id FROM loans_test)
)
SELECT split,
       CAST(count(*) AS BIGINT) AS total,
       CAST(CASE WHEN split = 'test' THEN NULL ELSE count_if(target = 0) END AS BIGINT) AS normals,
       CAST(CASE WHEN split = 'test' THEN NULL ELSE count_if(target = 1) END AS BIGINT) AS anomalies,
       CASE WHEN split = 'test' THEN NULL ELSE count_if(target = 1) / count(*) END AS anomaly_rate,
       CASE WHEN split = 'test' OR count_if(target = 1) = 0 THEN NULL
            ELSE count_if(target = 0) / count_if(target = 1) END AS class_ratio
FROM l
GROUP BY split
