WITH RECURSIVE links AS (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share FROM steps GROUP BY src, dst
),
nodes AS (
    SELECT item_id, count(*) FILTER (inward) AS steps_in, bool_and(inward) AS is_dead_end, count(*) OVER () AS n
    FROM (SELECT src AS item_id, false AS inward FROM steps UNION ALL SELECT dst, true FROM steps)
    GROUP BY item_id
),
scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, item_id, steps_in, is_dead_end, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT dst, sum(score * share) AS inflow FROM scores JOIN links ON src = item_id GROUP BY dst)
           ON dst = item_id
    WHERE iteration < 20
)
SELECT item_id, score, steps_in FROM scores WHERE iteration = 20
