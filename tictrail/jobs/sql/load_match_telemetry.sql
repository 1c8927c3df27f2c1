-- Samples and tic range of every player in every match and map.
WITH played AS (
    SELECT DISTINCT * FROM match_telemetry
    WHERE match_id IS NOT NULL AND player_name IS NOT NULL AND episode > 0 AND map_code IS NOT NULL AND tic > 0
      AND isfinite(pos_x) AND isfinite(pos_y) AND (health IS NULL OR health BETWEEN 0 AND 200)
)
SELECT match_id, episode, map_code, player_name, count(*) AS samples, min(tic) AS first_tic, max(tic) AS last_tic
FROM played GROUP BY ALL
