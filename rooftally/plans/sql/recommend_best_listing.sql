WITH rated AS (
    SELECT
        row_no,
        unit_price,
        median(unit_price) OVER (PARTITION BY l.property_purpose, l.locality, l.house_type) AS peer_median,
        100 * (peer_median - unit_price) / peer_median AS bargain_pct
    FROM tidy_listings AS l
    JOIN offers USING (row_no)
    WHERE unit_price IS NOT NULL AND l.locality IS NOT NULL AND l.house_type IS NOT NULL
)
SELECT search_id, row_no, unit_price, peer_median, bargain_pct
FROM search_matches
JOIN rated USING (row_no)
WHERE place <= 10
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY bargain_pct DESC, row_no) = 1
