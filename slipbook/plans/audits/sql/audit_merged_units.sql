SELECT *, com_debito > 0 AND com_debito < condominios AS cobranca_indevida
FROM (
    SELECT entrada, unidade,
           count(DISTINCT idcond) AS condominios,
           count(DISTINCT idcond) FILTER (aberto) AS com_debito
    FROM ${joined_slips}
    JOIN ${entries} ON contains(condominio, entrada)
    WHERE aberto OR status = 'Baixado'
    GROUP BY entrada, unidade
)
WHERE condominios >= 2
