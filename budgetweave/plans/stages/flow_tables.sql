-- uses: pivot_report
SELECT section AS flow, * EXCLUDE (section) FROM pivot_report WHERE section <> 'resumo'
