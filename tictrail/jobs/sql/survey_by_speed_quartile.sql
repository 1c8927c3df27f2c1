-- Mean raw subscale scores by quartile of player speed.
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
steps AS (
    SELECT *, lag(tic) OVER w AS prev_tic,
           sqrt((pos_x - lag(pos_x) OVER w) * (pos_x - lag(pos_x) OVER w)
              + (pos_y - lag(pos_y) OVER w) * (pos_y - lag(pos_y) OVER w)) AS step
    FROM clean
    WINDOW w AS (PARTITION BY player_name, episode, map_code ORDER BY tic, pos_x, pos_y)
),
movement AS (
    SELECT player_name, episode, map_code, sum(step) AS distance, max(tic) - min(tic) AS tics, count(*) AS samples
    FROM steps GROUP BY ALL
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
sp AS (SELECT player_name, sum(distance) / nullif(sum(tics), 0) AS speed FROM movement WHERE distance IS NOT NULL GROUP BY ALL),
ranked AS (SELECT player_name, (floor(4 * (row_number() OVER (ORDER BY speed, player_name) - 1) / count(*) OVER ()) + 1)::INTEGER AS quartile
                 FROM sp WHERE speed IS NOT NULL)
SELECT r.quartile, s.subscale, count(DISTINCT s.user_name) AS players, count(*) AS responses, avg(s.score)::DOUBLE AS avg_score
FROM scored s JOIN ranked r ON r.player_name = s.user_name GROUP BY ALL
