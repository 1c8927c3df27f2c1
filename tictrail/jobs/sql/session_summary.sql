-- One fact row per session.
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
)
SELECT player_name, episode, map_code, count(*) AS samples, min(tic) AS first_tic, max(tic) AS last_tic,
       (max(tic) - min(tic)) / 35 AS seconds, min(received_at) AS first_received, max(received_at) AS last_received,
       sum(step) AS distance, sum(step) / nullif(max(tic) - min(tic), 0) AS speed_per_tic,
       count(DISTINCT (floor(pos_x / 250)::INTEGER, floor(pos_y / 250)::INTEGER)) AS cells, min(health) AS min_health
FROM steps GROUP BY ALL
