-- Average-rank scaling of the filled scores within detector and split; an all-missing detector ranks 0.
WITH sf AS {{score_fill}},
g AS (SELECT detector, split, count(*) AS n, bool_and(filled) AS none FROM sf GROUP BY detector, split),
r AS (
    SELECT *, rank() OVER (PARTITION BY detector, split ORDER BY score) AS rk,
           count(*) OVER (PARTITION BY detector, split, score) AS ties
    FROM sf
)
SELECT r.id, r.split, r.detector,
       CASE WHEN g.none THEN 0.0 ELSE (r.rk + (r.ties - 1) / 2.0 - 1) / (g.n - 1 + 1e-12) END AS rank01
FROM r JOIN g USING (detector, split)
