-- Damage, health gained, armor lost and ammunition used per session.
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
r AS (
    SELECT player_name, episode, map_code, health, armor, ammo,
           lag(health) OVER w AS ph, lag(armor) OVER w AS pa, lag(ammo) OVER w AS pm
    FROM clean
    WINDOW w AS (PARTITION BY player_name, episode, map_code
                 ORDER BY tic, pos_x, pos_y, health NULLS FIRST, armor NULLS FIRST, ammo NULLS FIRST)
)
SELECT player_name, episode, map_code,
       coalesce(sum(greatest(ph - health, 0)), 0)::BIGINT AS damage_taken,
       coalesce(sum(greatest(health - ph, 0)), 0)::BIGINT AS health_gained,
       coalesce(sum(greatest(pa - armor, 0)), 0)::BIGINT AS armor_lost,
       coalesce(sum(greatest(pm - ammo, 0)), 0)::BIGINT AS ammo_used
FROM r GROUP BY ALL
