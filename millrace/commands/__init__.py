"""CLI entry points. Each connects a job to its configured logs, tables and readers."""

from millrace.commands import calls, counts, tasks, topics

COMMANDS = {
    "publish": topics.publish,
    "consume": topics.consume,
    "route": topics.route,
    "tap": topics.tap,
    "rekey": topics.rekey,
    "compact": topics.compact,
    "remove-resends": topics.remove_resends,
    "fan-out": topics.fan_out,
    "export-json": topics.export_json,
    "load-json": topics.load_json,
    "word-count": counts.word_count,
    "word-count-stream": counts.word_count_stream,
    "word-count-store": counts.word_count_store,
    "word-count-hourly": counts.word_count_hourly,
    "heavy-words": counts.heavy_words,
    "estimate-vocabulary": counts.estimate_vocabulary,
    "estimate-counts": counts.estimate_counts,
    "count-table": counts.count_table,
    "follow-count-table": counts.follow_count_table,
    "merge-counts": counts.merge_counts,
    "import-counts": counts.import_counts,
    "restore-counts": counts.restore_counts,
    "enrich-lines": counts.enrich_lines,
    "query-store": counts.query_store,
    "rewrite-states": tasks.rewrite_states,
    "unpack-lists": tasks.unpack_lists,
    "list-tasks": tasks.list_tasks,
    "submit-tasks": tasks.submit_tasks,
    "serve-tasks": tasks.serve_tasks,
    "reply-once": tasks.reply_once,
    "roll-up": tasks.roll_up,
    "restore-roll-up": tasks.restore_roll_up,
    "publish-answers": tasks.publish_answers,
    "list-statuses": tasks.list_statuses,
    "watch-timeouts": tasks.watch_timeouts,
    "scatter-gather": tasks.scatter_gather,
    "status-table": tasks.status_table,
    "state-board": tasks.state_board,
    "expire-statuses": tasks.expire_statuses,
    "redispatch": tasks.redispatch,
    "send-requests": calls.send_requests,
    "serve-requests": calls.serve_requests,
    "serve-typed": calls.serve_typed,
    "match-calls": calls.match_calls,
    "collect-replies": calls.collect_replies,
    "call": calls.call,
    "retry-calls": calls.retry_calls,
    "resume": calls.resume,
    "reset-offsets": calls.reset_offsets,
    "migrate": calls.migrate,
    "work-until-failure": calls.work_until_failure,
    "train-loss-model": calls.train_loss_model,
    "run": topics.run,
}
