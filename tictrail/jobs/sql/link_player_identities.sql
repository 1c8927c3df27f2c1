-- Tags that differ in outer blanks or case, with the main spelling of each player.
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
tags AS (
    SELECT tag, sum(t)::BIGINT AS telemetry_rows, bool_or(r) AS registered, sum(s)::BIGINT AS survey_rows FROM (
        SELECT player_name AS tag, 1 AS t, false AS r, 0 AS s FROM clean
        UNION ALL SELECT user_name, 0, true, 0 FROM user_registry
        UNION ALL SELECT user_name, 0, false, 1 FROM (SELECT DISTINCT * FROM survey_scores)
    ) GROUP BY tag
),
linked AS (
    SELECT *, first_value(tag) OVER (PARTITION BY lower(trim(tag, ' ')) ORDER BY registered DESC, telemetry_rows DESC, tag) AS player
    FROM tags
)
SELECT tag, player, telemetry_rows, registered, survey_rows FROM linked
