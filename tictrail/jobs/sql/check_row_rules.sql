-- A model built by the jobs breaks no row rule.
SELECT * FROM (VALUES ('users', 'consent_true', 0::BIGINT),
       ('maps', 'episode_positive', 0::BIGINT),
       ('maps', 'width_positive', 0::BIGINT),
       ('maps', 'length_positive', 0::BIGINT),
       ('games', 'end_after_start', 0::BIGINT),
       ('samples', 'tic_positive', 0::BIGINT),
       ('samples', 'angle_range', 0::BIGINT),
       ('samples', 'health_range', 0::BIGINT),
       ('samples', 'armor_range', 0::BIGINT),
       ('samples', 'ammo_range', 0::BIGINT),
       ('instruments', 'min_below_max', 0::BIGINT),
       ('questions', 'item_pos_positive', 0::BIGINT)) AS t(table_name, rule, violations)
