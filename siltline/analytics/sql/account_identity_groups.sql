WITH RECURSIVE uses AS (
    SELECT DISTINCT id, user_id FROM staged_user_events WHERE id IS NOT NULL
), reachable AS (
    SELECT id, id AS origin FROM uses
    UNION
    SELECT b.id, origin FROM reachable r JOIN uses a ON a.id = r.id JOIN uses b ON b.user_id = a.user_id
        WHERE origin < b.id
), members AS (
    SELECT id, min(origin) AS group_id FROM reachable GROUP BY id
)
SELECT id, group_id, group_accounts, group_users
FROM members JOIN (
    SELECT group_id, count(DISTINCT id) AS group_accounts, count(DISTINCT user_id) AS group_users
    FROM members JOIN uses USING (id)
    GROUP BY group_id
) USING (group_id)
