-- Rank correlation of movement measures with subscale means; equal values share the mean of their ranks.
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
reg AS (
    SELECT * FROM user_registry
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY created_at DESC, account_id DESC) = 1
),
vol AS (SELECT player_name, count(*) AS sessions, sum(samples)::BIGINT AS samples FROM movement GROUP BY ALL),
mv AS (SELECT player_name, sum(distance) AS total_distance, sum(tics)::BIGINT AS total_tics,
                  sum(distance) / nullif(sum(tics), 0) AS speed_per_tic FROM movement WHERE distance IS NOT NULL GROUP BY ALL),
subs AS (SELECT user_name,
                    avg(score) FILTER (WHERE subscale = 'Autonomy')::DOUBLE AS autonomy,
                    avg(score) FILTER (WHERE subscale = 'Competence')::DOUBLE AS competence,
                    avg(score) FILTER (WHERE subscale = 'Relatedness')::DOUBLE AS relatedness
             FROM scored GROUP BY user_name),
card AS (
SELECT u.user_name AS player_name, v.sessions, v.samples, mv.total_distance, mv.total_tics, mv.speed_per_tic,
       CASE WHEN r.experience IN ('beginner', 'intermediate', 'advanced', 'expert') THEN r.experience END AS experience,
       coalesce(r.consent_given, false) AS consent_given, subs.autonomy, subs.competence, subs.relatedness
FROM users u JOIN vol v ON v.player_name = u.user_name LEFT JOIN mv ON mv.player_name = u.user_name
LEFT JOIN reg r ON r.user_name = u.user_name LEFT JOIN subs ON subs.user_name = u.user_name
),
long AS (
    SELECT measure, subscale, x, y FROM (
        SELECT unnest([{'m': 'sessions', 'x': sessions::DOUBLE}, {'m': 'total_distance', 'x': total_distance},
                       {'m': 'total_tics', 'x': total_tics::DOUBLE}, {'m': 'speed_per_tic', 'x': speed_per_tic}], recursive := true),
               autonomy, competence, relatedness FROM card
    ) AS h(measure, x, autonomy, competence, relatedness),
    LATERAL (VALUES ('autonomy', autonomy), ('competence', competence), ('relatedness', relatedness)) AS n(subscale, y)
),
ranked AS (
    SELECT measure, subscale,
           rank() OVER (PARTITION BY measure, subscale ORDER BY x) + (count(*) OVER (PARTITION BY measure, subscale, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY measure, subscale ORDER BY y) + (count(*) OVER (PARTITION BY measure, subscale, y) - 1) / 2.0 AS ry
    FROM long WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT measure, subscale, count(*) AS players,
       CASE WHEN count(DISTINCT rx) > 1 AND count(DISTINCT ry) > 1 THEN corr(rx, ry) END AS correlation
FROM ranked GROUP BY ALL
