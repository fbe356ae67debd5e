SELECT *, count(*) AS copies FROM boleto JOIN contas USING (nossonumcnab) GROUP BY ALL
