-- Missing detector scores take the median of the same detector and split (0 when it has no score).
WITH sm AS {{score_matrix}},
u AS (
    SELECT id, split, 'amort' AS detector, amort AS score FROM sm
    UNION ALL SELECT id, split, 'cohort_lof', cohort_lof FROM sm
    UNION ALL SELECT id, split, 'rp_lof', rp_lof FROM sm
    UNION ALL SELECT id, split, 'ocsvm', ocsvm FROM sm
    UNION ALL SELECT id, split, 'rfod_temporal', rfod_temporal FROM sm
    UNION ALL SELECT id, split, 'rfod_temporal_topq', rfod_temporal_topq FROM sm
),
med AS (SELECT detector, split, coalesce(median(score), 0.0) AS med FROM u GROUP BY detector, split)
SELECT u.id, u.split, u.detector, coalesce(u.score, med.med) AS score, u.score IS NULL AS filled
FROM u JOIN med USING (detector, split)
