-- Overview row per map.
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
s AS (SELECT episode, map_code, player_name, count(*) AS n, max(tic) - min(tic) AS t FROM clean GROUP BY ALL),
c AS (SELECT episode, map_code, floor(pos_x / 250)::INTEGER AS cx, floor(pos_y / 250)::INTEGER AS cy, count(*) AS v FROM clean GROUP BY ALL),
top AS (SELECT episode, map_code, '(' || cx || ',' || cy || ')' AS top_cell, v AS top_visits FROM c
             QUALIFY row_number() OVER (PARTITION BY episode, map_code ORDER BY v DESC, cx, cy) = 1),
cc AS (SELECT episode, map_code, count(*) AS cells FROM c GROUP BY ALL),
agg AS (SELECT episode, map_code, count(*) AS sessions, count(DISTINCT player_name) AS players, sum(n)::BIGINT AS samples,
                     avg(t / 35) AS avg_seconds FROM s GROUP BY ALL)
SELECT a.episode, a.map_code,
       CASE a.map_code
           WHEN 'E1M2' THEN 'Nuclear Plant' WHEN 'E1M5' THEN 'Phobos Lab'
           WHEN 'E2M1' THEN 'Deimos Anomaly' WHEN 'E2M2' THEN 'Containment Area'
           WHEN 'E3M1' THEN 'Hell Keep' WHEN 'E3M2' THEN 'Slough of Despair'
           WHEN 'E3M5' THEN 'Unholy Cathedral' WHEN 'E4M1' THEN 'Hell Beneath'
           ELSE a.map_code END AS map_name,
       a.sessions, a.players, a.samples, cc.cells, a.avg_seconds, top.top_cell, top.top_visits
FROM agg a JOIN cc USING (episode, map_code) JOIN top USING (episode, map_code)
