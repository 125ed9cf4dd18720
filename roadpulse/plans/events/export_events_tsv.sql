SELECT {{tsv_line}} AS line FROM speed_events
