SELECT user_id, person_id, count(*) OVER (PARTITION BY person_id) AS person_size FROM linked_persons
