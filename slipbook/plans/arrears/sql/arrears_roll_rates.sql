SELECT mes, de, para,
       count(*) AS unidades,
       count(*) / sum(count(*)) OVER (PARTITION BY mes, de) AS taxa
FROM ${unit_stages}
WHERE para IS NOT NULL
GROUP BY mes, de, para
