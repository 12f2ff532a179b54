-- uses: internet_quartile_scores, zone_internet_pivot, deprivation_within_quartiles, high_low_internet_contrast
-- uses: score_correlate_ranking, coverage_vs_internet, computer_gap_by_subject, connected_low_scorers
SELECT 1 AS question, 'internet_quartile_scores' AS source_query, max(r_all) AS headline FROM internet_quartile_scores
UNION ALL
SELECT 2, 'zone_internet_pivot', max(avg_q4) FILTER (zona = 'Urbano/Mixto') - max(avg_q4) FILTER (zona = 'Rural')
FROM zone_internet_pivot
UNION ALL SELECT 3, 'deprivation_within_quartiles', r FROM deprivation_within_quartiles WHERE stratum = 'ALL'
UNION ALL SELECT 4, 'high_low_internet_contrast', max(gap) FROM high_low_internet_contrast
UNION ALL SELECT 5, 'score_correlate_ranking', r FROM score_correlate_ranking WHERE place = 1
UNION ALL SELECT 6, 'coverage_vs_internet', max(r_coverage) FROM coverage_vs_internet
UNION ALL SELECT 7, 'computer_gap_by_subject', max(gap) FROM computer_gap_by_subject
UNION ALL SELECT 8, 'connected_low_scorers', count(*) FROM connected_low_scorers
