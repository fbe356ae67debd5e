WITH expected AS (
    SELECT entrada, dia, date_trunc('week', dia)::DATE AS semana,
           'relatorio_' || lower(replace(entrada, ' ', '_')) || strftime(dia, '_%Y%m%d_') AS stem
    FROM (
        SELECT entrada,
               unnest(generate_series(DATE '2026-01-05', DATE '2026-03-01', INTERVAL 1 DAY)) AS dia
        FROM ${entries}
    )
), files AS (
    SELECT arquivo, left(arquivo, -11) AS stem
    FROM arquivos_saida
    WHERE tamanho > 0 AND regexp_full_match(right(arquivo, 11), '[0-9]{6}\.xlsx')
)
SELECT entrada, semana,
       count(arquivo) AS arquivos,
       max(arquivo) AS ultimo,
       CASE WHEN count(arquivo) FILTER (dia = semana) > 0 THEN 'no_dia'
            WHEN count(arquivo) > 0 THEN 'atrasado'
            ELSE 'ausente'
       END AS status
FROM expected
LEFT JOIN files USING (stem)
GROUP BY entrada, semana
