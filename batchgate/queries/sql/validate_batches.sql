SELECT batch_id, position IS NULL AS accepted, n_rules_broken::INTEGER AS n_rules_broken, position, judged.rule,
    count(offender) AS n_offenders, string_agg(offender, ', ' ORDER BY offender) AS offenders
FROM judged LEFT JOIN violations USING (batch_id, position)
GROUP BY ALL
