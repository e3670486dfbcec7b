WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (ORDER BY created_date, id) AS place FROM contacts
), holders AS (
    SELECT place, identifier FROM (
        SELECT place, unnest([
            'email ' || @normal(email), 'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS identifier
        FROM ranked
    ) WHERE identifier IS NOT NULL
), ties AS (
    SELECT place AS a, min(place) OVER (PARTITION BY identifier) AS b FROM holders
), links AS (
    SELECT a, b FROM ties UNION SELECT b, a FROM ties
), reached AS (
    -- Only a contact without an earlier neighbour can be the first of its group.
    SELECT place, place AS origin FROM ranked WHERE place NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = place WHERE b > origin
)
SELECT member.id, kept.id AS keep_id, count(*) OVER (PARTITION BY kept.id) AS group_size
FROM (SELECT place, min(origin) AS origin FROM reached GROUP BY place) found
JOIN ranked member ON member.place = found.place
JOIN ranked kept ON kept.place = found.origin
