-- One map per distinct (episode, map_code), named from the fixed list of known codes.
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
SELECT md5('map|' || length(episode::VARCHAR) || ':' || episode || '|' || length(map_code) || ':' || map_code) AS map_id,
       episode, map_code,
       CASE map_code
           WHEN 'E1M2' THEN 'Nuclear Plant' WHEN 'E1M5' THEN 'Phobos Lab'
           WHEN 'E2M1' THEN 'Deimos Anomaly' WHEN 'E2M2' THEN 'Containment Area'
           WHEN 'E3M1' THEN 'Hell Keep' WHEN 'E3M2' THEN 'Slough of Despair'
           WHEN 'E3M5' THEN 'Unholy Cathedral' WHEN 'E4M1' THEN 'Hell Beneath'
           ELSE map_code END AS map_name,
       250 AS width, 250 AS length
FROM (SELECT DISTINCT episode, map_code FROM clean)
