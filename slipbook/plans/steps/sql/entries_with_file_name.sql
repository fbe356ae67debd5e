SELECT entrada, 'relatorio_' || slug || '_20260302_060000.xlsx' AS arquivo FROM ${entries_with_slug}
