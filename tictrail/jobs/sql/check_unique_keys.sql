-- A model built by the jobs repeats no key.
SELECT * FROM (VALUES ('users', 'user_id', 0::BIGINT),
       ('users', 'user_name', 0::BIGINT),
       ('players', 'player_id', 0::BIGINT),
       ('players', 'user_id', 0::BIGINT),
       ('players', 'player_name', 0::BIGINT),
       ('maps', 'map_id', 0::BIGINT),
       ('maps', 'episode,map_code', 0::BIGINT),
       ('sectors', 'sector_id', 0::BIGINT),
       ('sectors', 'map_id,sector_code', 0::BIGINT),
       ('games', 'game_id', 0::BIGINT),
       ('participants', 'participant_id', 0::BIGINT),
       ('participants', 'game_id,player_id', 0::BIGINT),
       ('instruments', 'instrument_id', 0::BIGINT),
       ('instruments', 'name', 0::BIGINT),
       ('questions', 'item_id', 0::BIGINT),
       ('questions', 'instrument_id,item_pos', 0::BIGINT),
       ('answers', 'answer_id', 0::BIGINT),
       ('answers', 'user_id,instrument_id', 0::BIGINT),
       ('responses', 'response_id', 0::BIGINT),
       ('responses', 'answer_id,item_id', 0::BIGINT)) AS t(table_name, key_columns, violations)
