{{web_logs_ingest}}
