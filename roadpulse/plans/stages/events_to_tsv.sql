SELECT {{tsv_line}} AS line FROM {{log_events}}
