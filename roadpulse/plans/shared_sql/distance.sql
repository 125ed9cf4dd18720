-- Metres along the great circle between the points of two rows.
2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(<b>.lat - <a>.lat) / 2), 2)
    + cos(radians(<a>.lat)) * cos(radians(<b>.lat)) * pow(sin(radians(<b>.lon - <a>.lon) / 2), 2))))
