-- Shortest and longest session path per player, 2 decimals.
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
    SELECT player_name, episode, map_code, tic, pos_x, pos_y,
           sqrt((pos_x - lag(pos_x) OVER w) * (pos_x - lag(pos_x) OVER w)
              + (pos_y - lag(pos_y) OVER w) * (pos_y - lag(pos_y) OVER w)) AS step
    FROM clean
    WINDOW w AS (PARTITION BY player_name, episode, map_code ORDER BY tic, pos_x, pos_y)
),
paths AS (SELECT player_name, episode, map_code, sum(step) AS d FROM steps GROUP BY ALL HAVING count(step) > 0)
SELECT player_name, round(min(d)::DECIMAL(38, 9), 2)::DOUBLE AS min_distance,
       round(max(d)::DECIMAL(38, 9), 2)::DOUBLE AS max_distance
FROM paths GROUP BY player_name
