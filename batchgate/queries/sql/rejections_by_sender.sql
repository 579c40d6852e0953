WITH sized AS (
    SELECT coalesce(sender, '(unknown)') AS sender, position, rule,
        date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month,
        (SELECT count(*) FROM typed WHERE typed.batch_id = judged.batch_id) AS size
    FROM judged
)
SELECT sender, received_month, count(*) AS n_batches, count(rule) AS n_rejected,
    first(rule ORDER BY n_alike DESC, position) AS top_rule,
    sum(size)::BIGINT AS n_rows, sum(if(rule IS NULL, 0, size))::BIGINT AS n_rows_held
FROM (SELECT *, count(rule) OVER (PARTITION BY sender, received_month, rule) AS n_alike FROM sized)
GROUP BY ALL
