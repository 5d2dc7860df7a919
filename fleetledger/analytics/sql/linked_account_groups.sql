-- Groups of accounts, from the transitive closure of shared contact details.
WITH RECURSIVE contacts AS (
    SELECT user_id, unnest(['email', 'licence', 'phone']) AS kind, translate(
        unnest([trim(email, ' '), trim(licence_number, ' '), regexp_replace(phone, '[^0-9]', '', 'g')]),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
    FROM users
),
links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM contacts AS a JOIN contacts AS b USING (kind, value) WHERE value <> ''
),
reachable AS (
    SELECT user_id, user_id AS other FROM users
    UNION
    SELECT user_id, there FROM reachable JOIN links ON here = other
)
SELECT user_id, group_id, count(*) OVER same_group AS group_size, coalesce(sum(spent) OVER same_group, 0) AS group_spent
FROM (SELECT user_id, min(other) AS group_id FROM reachable GROUP BY ALL)
LEFT JOIN (SELECT user_id, sum(total_amount) AS spent FROM rental_transactions GROUP BY ALL) USING (user_id)
WINDOW same_group AS (PARTITION BY group_id)
