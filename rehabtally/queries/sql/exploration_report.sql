SELECT 'rows' AS section, 'clean_visits' AS item, count(*)::DOUBLE AS value FROM visits
UNION ALL
SELECT 'rows', 'collapse_episodes', count(*) FROM (@collapse_episodes)
UNION ALL
SELECT 'rows', 'treatment_anomalies', count(*) FROM (@treatment_anomalies)
UNION ALL
SELECT 'outliers', column_name, "percent" FROM (@outlier_rate)
UNION ALL
SELECT 'department_test', unnest(['h', 'p', 'epsilon_squared']), unnest([h, p, epsilon_squared])
FROM (@department_kruskal_wallis)
UNION ALL
SELECT 'department', department, mean_sessions FROM (@department_mean_sessions)
UNION ALL
SELECT 'age_group', age_group, mean_sessions FROM (@age_group_mean_sessions)
UNION ALL
SELECT 'site', site, mean_sessions FROM (@site_summary)
UNION ALL
SELECT 'condition', item, cohens_d FROM (@top_condition_effects) WHERE cohort = 'with'
UNION ALL
SELECT unnest(['domestic', 'foreign']), treatment, unnest([mean_domestic, mean_foreign])
FROM (@nationality_comparison)
UNION ALL
SELECT 'minutes', 'r', r FROM (@minutes_sessions_pearson)
UNION ALL
SELECT 'minutes', 'rho', rho FROM (@minutes_sessions_spearman)
