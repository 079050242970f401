-- Each linked id with the least id that it is chained to, passed along links while it improves.
WITH RECURSIVE neighbours AS (
    SELECT user_id AS a, linked_user_id AS b FROM identity_links
    UNION SELECT linked_user_id, user_id FROM identity_links
), labels(user_id, person_id) USING KEY (user_id) AS (
    SELECT DISTINCT a, a FROM neighbours WHERE a IS NOT NULL
    UNION ALL
    SELECT known.user_id, min(labels.person_id)
    FROM labels
    JOIN neighbours ON a = labels.user_id
    JOIN recurring.labels AS known ON known.user_id = b AND labels.person_id < known.person_id
    GROUP BY known.user_id
)
SELECT * FROM labels
