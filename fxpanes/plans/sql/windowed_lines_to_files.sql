-- Windowed lines with the folder name of their window.
SELECT 'win=' || strftime(make_timestamp(epoch_us("window"."start")), '%Y%m%dT%H%M') || '-'
       || strftime(make_timestamp(epoch_us("window"."end")), '%Y%m%dT%H%M') AS window_dir, value
FROM windowed_lines
