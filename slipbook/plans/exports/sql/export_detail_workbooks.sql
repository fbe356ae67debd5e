SELECT entrada, if(strlen(name) <= 255, name, NULL) AS arquivo,
       regexp_replace(left(entrada, 30), '[\[\]:*?/\\]', '_', 'g') AS aba,
       count(unidade) AS registros
FROM (SELECT entrada, 'boletos_' || slug || '_20260302_060000.xlsx' AS name FROM ${entry_slugs})
LEFT JOIN ${entry_slips} USING (entrada)
GROUP BY entrada, name
