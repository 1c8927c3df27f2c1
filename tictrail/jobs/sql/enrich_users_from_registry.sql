-- Users with their winning registration's account, in-domain profile and consent.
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
SELECT u.player_name AS user_name, r.account_id,
       CASE WHEN r.gender IN ('male', 'female', 'non_binary', 'prefer_not_to_say') THEN r.gender END AS gender,
       CASE WHEN r.experience IN ('beginner', 'intermediate', 'advanced', 'expert') THEN r.experience END AS experience,
       coalesce(r.created_at, TIMESTAMP '2024-02-01 00:00:00') AS created_at, coalesce(r.consent_given, false) AS consent_given
FROM (SELECT DISTINCT player_name FROM clean) u LEFT JOIN reg r ON r.user_name = u.player_name
