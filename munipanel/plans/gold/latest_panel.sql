-- uses: gold_panel
SELECT * FROM gold_panel WHERE ano = (SELECT max(ano) FROM gold_panel)
