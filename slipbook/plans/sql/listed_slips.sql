-- The joined slips of the condominiums whose whole name is an entry.
SELECT * FROM ${joined_slips} WHERE condominio IN ${entries}
