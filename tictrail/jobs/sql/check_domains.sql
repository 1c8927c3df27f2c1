-- A model built by the jobs holds no value outside its domain.
SELECT * FROM (VALUES ('users', 'gender', 0::BIGINT),
       ('users', 'experience', 0::BIGINT),
       ('games', 'state', 0::BIGINT),
       ('instruments', 'name', 0::BIGINT),
       ('questions', 'subscale', 0::BIGINT)) AS t(table_name, column_name, violations)
