-- Row counts after deleting the games logged under unknown map codes.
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
),
reg AS (
    SELECT * FROM user_registry
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY created_at DESC, account_id DESC) = 1
),
sheets AS (SELECT 'PlayNeeds-9' AS instrument, user_name FROM users UNION SELECT DISTINCT instrument, user_name FROM usable)
SELECT * FROM (VALUES
    ('users', (SELECT count(*) FROM users WHERE true)),
    ('players', (SELECT count(*) FROM users WHERE true)),
    ('maps', (SELECT count(DISTINCT (episode, map_code)) FROM clean)),
    ('sectors', (SELECT count(DISTINCT (episode, map_code, source_cell)) FROM clean)),
    ('games', (SELECT count(DISTINCT (player_name, episode, map_code)) FROM clean WHERE map_code IN ('E1M2', 'E1M5', 'E2M1', 'E2M2', 'E3M1', 'E3M2', 'E3M5', 'E4M1'))),
    ('participants', (SELECT count(DISTINCT (player_name, episode, map_code)) FROM clean WHERE map_code IN ('E1M2', 'E1M5', 'E2M1', 'E2M2', 'E3M1', 'E3M2', 'E3M5', 'E4M1'))),
    ('samples', (SELECT count(*) FROM clean WHERE map_code IN ('E1M2', 'E1M5', 'E2M1', 'E2M2', 'E3M1', 'E3M2', 'E3M5', 'E4M1'))),
    ('instruments', (SELECT count(*) FROM survey_instruments)),
    ('questions', (SELECT count(*) FROM (SELECT DISTINCT instrument, item_pos FROM questions))),
    ('answers', (SELECT count(*) FROM sheets WHERE true)),
    ('responses', (SELECT count(*) FROM stored WHERE true))
) AS t(table_name, row_count)
