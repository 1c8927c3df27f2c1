-- Players ranked by total path within each episode.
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
steps AS (
    SELECT *, lag(tic) OVER w AS prev_tic,
           sqrt((pos_x - lag(pos_x) OVER w) * (pos_x - lag(pos_x) OVER w)
              + (pos_y - lag(pos_y) OVER w) * (pos_y - lag(pos_y) OVER w)) AS step
    FROM clean
    WINDOW w AS (PARTITION BY player_name, episode, map_code ORDER BY tic, pos_x, pos_y)
),
movement AS (
    SELECT player_name, episode, map_code, sum(step) AS distance, max(tic) - min(tic) AS tics, count(*) AS samples
    FROM steps GROUP BY ALL
),
t AS (SELECT episode, player_name, sum(distance) AS total_distance FROM movement WHERE distance IS NOT NULL GROUP BY ALL)
SELECT episode, player_name, total_distance,
       rank() OVER (PARTITION BY episode ORDER BY total_distance)::INTEGER AS path_rank,
       count(*) OVER (PARTITION BY episode) AS players
FROM t
