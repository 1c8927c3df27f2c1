-- Submission rows that cannot be merged, repeats, resubmissions and out-of-scale scores.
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
    SELECT s.*, q.subscale, q.min_score, q.max_score FROM stored s JOIN questions q USING (instrument, item_pos)
)
SELECT * FROM (VALUES
    ('exact_repeat', (SELECT count(*) FROM survey_scores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_scores))),
    ('unknown_instrument', (SELECT count(*) FROM survey_scores WHERE instrument NOT IN (SELECT name FROM survey_instruments))),
    ('unknown_item', (SELECT count(*) FROM survey_scores s WHERE s.instrument IN (SELECT name FROM survey_instruments)
                      AND NOT EXISTS (SELECT 1 FROM questions q WHERE q.instrument = s.instrument AND q.item_pos = s.item_pos))),
    ('unknown_user', (SELECT count(*) FROM survey_scores WHERE user_name NOT IN (SELECT user_name FROM users))),
    ('null_score', (SELECT count(*) FROM survey_scores WHERE score IS NULL)),
    ('out_of_scale', (SELECT count(*) FROM survey_scores s JOIN survey_instruments i ON i.name = s.instrument
                      WHERE s.score < i.min_score OR s.score > i.max_score)),
    ('resubmitted', (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_scores))
                    - (SELECT count(*) FROM (SELECT DISTINCT user_name, instrument, item_pos FROM survey_scores)))
) AS t(rule, violations)
