WITH open_rows AS (
    SELECT idcond, numloja, mesreferencia,
           regexp_replace(mesreferencia, '^([0-9]{2})/([0-9]{4})$', '\2-\1') AS iso
    FROM ${ledger}
    WHERE aberto
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(iso, '[0-9]{4}-[0-9]{2}') AND iso >= '1900'
                   THEN try_cast(iso || '-01' AS DATE) END AS mes
    FROM open_rows
)
SELECT idcond, numloja,
       min(mesreferencia) AS mes_texto,
       min(mes) AS mes_calendario,
       count(*) - count(mes) AS ilegiveis,
       min(mes) IS DISTINCT FROM first(mes ORDER BY mesreferencia NULLS LAST) AS diverge
FROM parsed
GROUP BY idcond, numloja
