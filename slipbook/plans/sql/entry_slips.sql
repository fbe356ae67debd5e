-- The distinct settled or open slips of each entry that their condominium's name contains.
SELECT DISTINCT * EXCLUDE (idcond)
FROM ${joined_slips}
JOIN ${entries} ON contains(condominio, entrada)
WHERE aberto OR status = 'Baixado'
