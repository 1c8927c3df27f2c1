-- Position of every replay at each whole second of its game clock, on straight lines between recorded tics.
WITH clean AS (
    SELECT DISTINCT * FROM telemetry_raw
    WHERE player_name IS NOT NULL AND episode IS NOT NULL AND map_code IS NOT NULL
      AND source_cell IS NOT NULL AND tic IS NOT NULL
      AND pos_x IS NOT NULL AND pos_y IS NOT NULL AND pos_z IS NOT NULL
      AND isfinite(pos_x) AND isfinite(pos_y) AND isfinite(pos_z)
      AND episode > 0 AND tic > 0
      AND (angle IS NULL OR (angle >= 0 AND angle < 360))
      AND (health IS NULL OR health BETWEEN 0 AND 200)
      AND (armor IS NULL OR armor BETWEEN 0 AND 200)
      AND (ammo IS NULL OR ammo BETWEEN 0 AND 999)
),
started AS (SELECT *, epoch_us(received_at) * 35 - tic::BIGINT * 1000000 AS start FROM clean),
marked AS (
    SELECT *, coalesce(start - lag(start) OVER w > 350000000, true)::INT AS begins FROM started
    WINDOW w AS (PARTITION BY player_name, episode, map_code ORDER BY start)
),
cut AS (
    SELECT *, sum(begins) OVER (PARTITION BY player_name, episode, map_code ORDER BY start) AS run FROM marked
),
runs AS (
    SELECT player_name, episode, map_code, run, count(*) AS n, min(tic) AS low, max(tic) AS high FROM cut GROUP BY ALL
),
homes AS (
    SELECT r.player_name, r.episode, r.map_code, r.run, coalesce(max(h.run), any_value(r.run)) AS home
    FROM runs r LEFT JOIN runs h ON r.n = 1 AND h.run < r.run AND h.low < r.low AND h.high > r.low
        AND h.player_name = r.player_name AND h.episode = r.episode AND h.map_code = r.map_code
    GROUP BY ALL
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY player_name, episode, map_code ORDER BY home)::INT AS replay FROM homes
),
placed AS (SELECT c.*, n.replay FROM cut c JOIN numbered n USING (player_name, episode, map_code, run)),
points AS (
    SELECT player_name, episode, map_code, replay, tic, avg(pos_x) AS x, avg(pos_y) AS y FROM placed GROUP BY ALL
),
pairs AS (
    SELECT *, lead(tic) OVER w AS next_tic, lead(x) OVER w AS next_x, lead(y) OVER w AS next_y
    FROM points WINDOW w AS (PARTITION BY player_name, episode, map_code, replay ORDER BY tic)
),
seconds AS (
    SELECT *, unnest(range((tic + 34) // 35, (coalesce(next_tic, tic + 1) + 34) // 35)) AS second FROM pairs
)
SELECT player_name, episode, map_code, replay, second::INT AS second,
       CASE WHEN second * 35 = tic THEN x ELSE x + (next_x - x) * (second * 35 - tic) / (next_tic - tic) END AS pos_x,
       CASE WHEN second * 35 = tic THEN y ELSE y + (next_y - y) * (second * 35 - tic) / (next_tic - tic) END AS pos_y
FROM seconds
