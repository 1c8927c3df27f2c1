-- Per episode, the least total path player and the exact mean of all their scores.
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
steps AS (
    SELECT player_name, episode, map_code,
           sqrt((pos_x - lag(pos_x) OVER w) * (pos_x - lag(pos_x) OVER w)
              + (pos_y - lag(pos_y) OVER w) * (pos_y - lag(pos_y) OVER w)) AS step
    FROM clean
    WINDOW w AS (PARTITION BY player_name, episode, map_code ORDER BY tic, pos_x, pos_y)
),
paths AS (SELECT player_name, episode, sum(step) AS d FROM steps GROUP BY player_name, episode, map_code HAVING count(step) > 0),
totals AS (SELECT episode, player_name, sum(d) AS total FROM paths GROUP BY ALL),
winners AS (SELECT * FROM totals QUALIFY row_number() OVER (PARTITION BY episode ORDER BY total, player_name) = 1),
per_player AS (SELECT user_name, sum(score) AS s, count(*) AS n FROM stored GROUP BY user_name)
SELECT w.episode, w.player_name, round(w.total::DECIMAL(38, 9), 2)::DOUBLE AS total_distance,
       (sign(p.s) * ((200 * abs(p.s) + p.n) // (2 * p.n)))::DOUBLE / 100 AS avg_score
FROM winners w JOIN per_player p ON p.user_name = w.player_name
