SELECT *, recuperado::DOUBLE / valor_atrasado::DOUBLE AS taxa
FROM (
    SELECT coorte, idade,
           sum(valor) AS valor_atrasado,
           coalesce(sum(valor) FILTER (datapagamento < coorte + to_months(idade + 1)), 0)
               AS recuperado
    FROM (
        SELECT *, date_trunc('month', datavencimento)::DATE AS coorte,
               unnest(range(13))::INT AS idade
        FROM ${ledger}
        WHERE valor > 0
          AND datavencimento < DATE '2026-03-01'
          AND (aberto OR datapagamento > datavencimento)
    )
    WHERE coorte + to_months(idade) <= DATE '2026-02-01'
    GROUP BY coorte, idade
)
