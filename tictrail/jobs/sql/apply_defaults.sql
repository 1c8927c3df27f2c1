-- New users of two sources; what a source leaves out has its default, what it gives stays, nulls included.
SELECT 'registry' AS source, user_name, gender, experience, created_at, consent_given FROM user_registry
UNION ALL
SELECT DISTINCT 'telemetry', player_name, NULL, NULL, TIMESTAMP '2024-02-01 00:00:00', false
FROM telemetry_raw WHERE player_name IS NOT NULL
