-- Every question of the catalog with its instrument's attributes.
SELECT i.name AS instrument, i.version, i.min_score, i.max_score, q.item_pos, q.item_text, q.subscale
FROM survey_instruments i JOIN (SELECT DISTINCT * FROM survey_questions) q ON q.instrument = i.name
