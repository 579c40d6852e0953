SELECT batch_id, outcome, blocked_by FROM in_line
