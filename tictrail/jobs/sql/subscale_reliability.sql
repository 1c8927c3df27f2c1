-- Cronbach's alpha per instrument and subscale over fully answered sheets.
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
g AS (SELECT instrument, subscale, count(*) AS k FROM questions GROUP BY ALL),
sheet AS (SELECT user_name, instrument, subscale, count(*) AS n, sum(score) AS s FROM scored GROUP BY ALL),
done AS (SELECT sheet.* FROM sheet JOIN g ON g.instrument = sheet.instrument AND g.subscale IS NOT DISTINCT FROM sheet.subscale
              WHERE sheet.n = g.k),
sv AS (SELECT instrument, subscale, count(*) AS sheets, var_samp(s) AS sum_var FROM done GROUP BY ALL),
iv AS (SELECT instrument, subscale, sum(v) AS item_var FROM (
              SELECT sc.instrument, sc.subscale, sc.item_pos, var_samp(sc.score) AS v FROM scored sc
              JOIN done d ON d.user_name = sc.user_name AND d.instrument = sc.instrument AND d.subscale IS NOT DISTINCT FROM sc.subscale
              GROUP BY ALL) GROUP BY ALL)
SELECT g.instrument, g.subscale, g.k AS items, coalesce(sv.sheets, 0) AS sheets,
       CASE WHEN g.k >= 2 AND sv.sheets >= 2 AND sv.sum_var <> 0 THEN g.k / (g.k - 1) * (1 - iv.item_var / sv.sum_var) END AS alpha
FROM g
LEFT JOIN sv ON sv.instrument = g.instrument AND sv.subscale IS NOT DISTINCT FROM g.subscale
LEFT JOIN iv ON iv.instrument = g.instrument AND iv.subscale IS NOT DISTINCT FROM g.subscale
