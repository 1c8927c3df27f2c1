-- Cells each player visited on each map against all visited cells there.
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
pc AS (
    SELECT DISTINCT player_name, episode, map_code, floor(pos_x / 250)::INTEGER AS cx, floor(pos_y / 250)::INTEGER AS cy FROM clean
),
mc AS (SELECT episode, map_code, count(DISTINCT (cx, cy)) AS map_cells FROM pc GROUP BY ALL)
SELECT p.player_name, p.episode, p.map_code, count(*) AS cells_visited, any_value(m.map_cells) AS map_cells,
       count(*) / any_value(m.map_cells) AS coverage
FROM pc p JOIN mc m USING (episode, map_code) GROUP BY p.player_name, p.episode, p.map_code
