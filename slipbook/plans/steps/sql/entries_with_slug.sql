SELECT entrada, lower(replace(entrada, ' ', '_')) AS slug FROM ${entries}
