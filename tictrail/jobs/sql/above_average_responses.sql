-- Answers of players whose total tic span is above the mean over all players with samples.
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
users AS (SELECT DISTINCT player_name AS user_name FROM clean),
questions AS (
    SELECT DISTINCT q.instrument, q.item_pos, q.subscale, i.min_score, i.max_score
    FROM survey_questions q JOIN survey_instruments i ON i.name = q.instrument
),
usable AS (
    SELECT s.* FROM survey_scores s
    JOIN users u ON u.user_name = s.user_name
    JOIN questions q ON q.instrument = s.instrument AND q.item_pos = s.item_pos
    WHERE s.score IS NOT NULL
),
stored AS (
    SELECT user_name, instrument, item_pos, score FROM usable
    QUALIFY row_number() OVER (PARTITION BY user_name, instrument, item_pos ORDER BY submitted_at, response_id) = 1
),
scored AS (
    SELECT s.*, q.subscale FROM stored s JOIN questions q USING (instrument, item_pos)
),
spans AS (SELECT player_name, sum(t)::BIGINT AS total_tics FROM (
    SELECT player_name, max(tic) - min(tic) AS t FROM clean GROUP BY player_name, episode, map_code) GROUP BY player_name),
above AS (
    SELECT * FROM spans
    WHERE total_tics::HUGEINT * (SELECT count(*) FROM spans) > (SELECT sum(total_tics) FROM spans)
)
SELECT a.player_name, a.total_tics, s.instrument, s.item_pos, s.subscale, s.score
FROM above a JOIN scored s ON s.user_name = a.player_name
