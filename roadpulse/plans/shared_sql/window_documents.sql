-- Window means in the text form of index documents.
SELECT tmc_code, strftime(window_end, '%Y-%m-%dT%H:%M:%S+0000') AS "timestamp",
       {{printed x=lat}} || ',' || {{printed x=lon}} AS location, speed, window_end, is_closed
FROM {{window_means events=<events> minutes=<minutes>}}
