-- Each entry with its slug, which is null if it is shared or holds a forbidden character.
SELECT entrada,
       CASE WHEN count(*) OVER (PARTITION BY name) = 1 AND NOT regexp_matches(name, '[/\\\x00-\x1f]')
            THEN name END AS slug
FROM (SELECT entrada, lower(replace(entrada, ' ', '_')) AS name FROM ${entries})
