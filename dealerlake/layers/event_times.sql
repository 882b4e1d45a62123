-- The rows of `delivered` with the day and minute of their request. A value counts only if
-- writing it out again gives the very same text.
SELECT
    * EXCLUDE (parsed_day, parsed_minute),
    CASE WHEN strftime(parsed_day, '%d/%m/%Y') = fecha AND year(parsed_day) > 0
        THEN parsed_day::DATE END AS _fecha_evt,
    CASE WHEN strftime(parsed_minute, '%d/%m/%Y %H:%M') = concat_ws(' ', fecha, hora)
            AND year(parsed_minute) > 0
        THEN make_timestamptz(epoch_us(parsed_minute)) END AS _hora_evt
FROM (
    SELECT
        *,
        try_strptime(fecha, '%d/%m/%Y') AS parsed_day,
        try_strptime(concat_ws(' ', fecha, hora), '%d/%m/%Y %H:%M') AS parsed_minute
    FROM delivered
)
