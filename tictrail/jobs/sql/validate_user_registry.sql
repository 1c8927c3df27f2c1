-- Consent, domain and duplicate problems of the account registry.
UNPIVOT (
    SELECT
        count(*) FILTER (WHERE consent_given IS NULL OR NOT consent_given) AS consent_not_given,
        count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('male', 'female', 'non_binary', 'prefer_not_to_say')) AS gender_domain,
        count(*) FILTER (WHERE experience IS NOT NULL AND experience NOT IN ('beginner', 'intermediate', 'advanced', 'expert')) AS experience_domain,
        count(*) - count(DISTINCT user_name) AS duplicate_user_name,
        count(*) FILTER (WHERE regexp_matches(user_name, '^\s|\s$')) AS untrimmed_user_name
    FROM user_registry
) ON COLUMNS(*) INTO NAME rule VALUE violations
