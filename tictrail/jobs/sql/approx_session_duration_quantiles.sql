-- Sessions and the durations at ranks ceil(0.5 n) and ceil(0.9 n) per map.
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
)
SELECT episode, map_code, any_value(n) AS sessions,
       min(s) FILTER (WHERE r >= ceil(0.5 * n)) AS p50_seconds, min(s) FILTER (WHERE r >= ceil(0.9 * n)) AS p90_seconds
FROM (SELECT episode, map_code, s, row_number() OVER (PARTITION BY episode, map_code ORDER BY s) AS r,
             count(*) OVER (PARTITION BY episode, map_code) AS n
      FROM (SELECT episode, map_code, (max(tic) - min(tic)) / 35 AS s FROM clean GROUP BY player_name, episode, map_code))
GROUP BY ALL
