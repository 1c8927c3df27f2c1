-- Entries into each cell: first samples of sessions and samples that change cell.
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
seq AS (
    SELECT *, floor(pos_x / 250)::INTEGER AS cx, floor(pos_y / 250)::INTEGER AS cy,
           lag(floor(pos_x / 250)::INTEGER) OVER w AS pcx, lag(floor(pos_y / 250)::INTEGER) OVER w AS pcy,
           row_number() OVER w AS rn
    FROM clean
    WINDOW w AS (PARTITION BY player_name, episode, map_code ORDER BY tic, pos_x, pos_y)
)
SELECT episode, map_code, '(' || cx || ',' || cy || ')' AS cell, count(*) AS entries
FROM seq WHERE rn = 1 OR cx <> pcx OR cy <> pcy GROUP BY episode, map_code, cx, cy
