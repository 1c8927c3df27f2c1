-- A model built by the jobs has no null in any required column.
SELECT * FROM (VALUES ('users', 'user_id', 0::BIGINT),
       ('users', 'user_name', 0::BIGINT),
       ('users', 'created_at', 0::BIGINT),
       ('users', 'consent_given', 0::BIGINT),
       ('players', 'player_id', 0::BIGINT),
       ('players', 'user_id', 0::BIGINT),
       ('players', 'player_name', 0::BIGINT),
       ('maps', 'map_id', 0::BIGINT),
       ('maps', 'episode', 0::BIGINT),
       ('sectors', 'sector_id', 0::BIGINT),
       ('sectors', 'map_id', 0::BIGINT),
       ('sectors', 'sector_code', 0::BIGINT),
       ('games', 'game_id', 0::BIGINT),
       ('games', 'map_id', 0::BIGINT),
       ('games', 'state', 0::BIGINT),
       ('games', 'started_at', 0::BIGINT),
       ('participants', 'participant_id', 0::BIGINT),
       ('participants', 'game_id', 0::BIGINT),
       ('participants', 'player_id', 0::BIGINT),
       ('participants', 'joined_at', 0::BIGINT),
       ('samples', 'participant_id', 0::BIGINT),
       ('samples', 'tic', 0::BIGINT),
       ('samples', 'pos_x', 0::BIGINT),
       ('samples', 'pos_y', 0::BIGINT),
       ('samples', 'pos_z', 0::BIGINT),
       ('samples', 'registered_at', 0::BIGINT),
       ('instruments', 'instrument_id', 0::BIGINT),
       ('instruments', 'name', 0::BIGINT),
       ('questions', 'item_id', 0::BIGINT),
       ('questions', 'instrument_id', 0::BIGINT),
       ('questions', 'item_pos', 0::BIGINT),
       ('questions', 'item_text', 0::BIGINT),
       ('answers', 'answer_id', 0::BIGINT),
       ('answers', 'user_id', 0::BIGINT),
       ('answers', 'instrument_id', 0::BIGINT),
       ('answers', 'ended_at', 0::BIGINT),
       ('responses', 'response_id', 0::BIGINT),
       ('responses', 'answer_id', 0::BIGINT),
       ('responses', 'item_id', 0::BIGINT),
       ('responses', 'score', 0::BIGINT)) AS t(table_name, column_name, violations)
