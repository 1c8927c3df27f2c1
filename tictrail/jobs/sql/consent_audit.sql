-- Users whose telemetry is stored without a consenting registration.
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
reg AS (
    SELECT * FROM user_registry
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY created_at DESC, account_id DESC) = 1
)
SELECT c.player_name AS user_name,
       CASE WHEN r.user_name IS NULL THEN 'no_registration' WHEN r.consent_given IS NULL THEN 'consent_null' ELSE 'consent_false' END AS reason,
       count(DISTINCT (c.episode, c.map_code)) AS sessions, count(*) AS samples
FROM clean c LEFT JOIN reg r ON r.user_name = c.player_name
WHERE r.user_name IS NULL OR r.consent_given IS NULL OR NOT r.consent_given
GROUP BY ALL
