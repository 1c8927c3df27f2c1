-- Rows of the raw feed breaking each staging rule.
UNPIVOT (
    SELECT
        count(*) FILTER (WHERE player_name IS NULL) AS player_name_null,
        count(*) FILTER (WHERE episode IS NULL) AS episode_null,
        count(*) FILTER (WHERE map_code IS NULL) AS map_code_null,
        count(*) FILTER (WHERE source_cell IS NULL) AS source_cell_null,
        count(*) FILTER (WHERE tic IS NULL) AS tic_null,
        count(*) FILTER (WHERE pos_x IS NULL) AS pos_x_null,
        count(*) FILTER (WHERE pos_y IS NULL) AS pos_y_null,
        count(*) FILTER (WHERE pos_z IS NULL) AS pos_z_null,
        count(*) FILTER (WHERE coalesce(NOT isfinite(pos_x), false) OR coalesce(NOT isfinite(pos_y), false)
                            OR coalesce(NOT isfinite(pos_z), false)) AS position_not_finite,
        count(*) FILTER (WHERE episode <= 0) AS episode_positive,
        count(*) FILTER (WHERE tic <= 0) AS tic_positive,
        count(*) FILTER (WHERE angle < 0 OR angle >= 360) AS angle_range,
        count(*) FILTER (WHERE health < 0 OR health > 200) AS health_range,
        count(*) FILTER (WHERE armor < 0 OR armor > 200) AS armor_range,
        count(*) FILTER (WHERE ammo < 0 OR ammo > 999) AS ammo_range
    FROM telemetry_raw
) ON COLUMNS(*) INTO NAME rule VALUE violations
