-- A model built by the jobs has no orphan reference.
SELECT * FROM (VALUES ('players.user_id', 'users', 0::BIGINT),
       ('sectors.map_id', 'maps', 0::BIGINT),
       ('games.map_id', 'maps', 0::BIGINT),
       ('participants.game_id', 'games', 0::BIGINT),
       ('participants.player_id', 'players', 0::BIGINT),
       ('samples.participant_id', 'participants', 0::BIGINT),
       ('questions.instrument_id', 'instruments', 0::BIGINT),
       ('answers.user_id', 'users', 0::BIGINT),
       ('answers.instrument_id', 'instruments', 0::BIGINT),
       ('responses.answer_id', 'answers', 0::BIGINT),
       ('responses.item_id', 'questions', 0::BIGINT)) AS t(child, parent, violations)
