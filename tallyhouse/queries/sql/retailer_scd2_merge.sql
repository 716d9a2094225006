WITH incoming AS (
        SELECT retailerid AS retailer_id, [retailername, nullif(channel, 'None'), nullif(location, 'None')] AS state
        FROM sales_arrivals
        WHERE retailerid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY retailerid ORDER BY date DESC, arrival_id DESC) = 1),
     judged AS (
        SELECT s.*,
               is_current AND state IS NOT NULL AND ([retailer_name, channel, location] IS DISTINCT FROM state)
                   AS closes
        FROM stored_retailers s LEFT JOIN incoming USING (retailer_id))
SELECT retailer_id, retailer_name, channel, location, if(closes, DATE '2024-03-11', end_date) AS end_date,
       is_current AND NOT closes AS is_current
FROM judged
UNION ALL
SELECT retailer_id, state[1], state[2], state[3], NULL, true
FROM incoming ANTI JOIN (FROM judged WHERE is_current AND NOT closes) USING (retailer_id)
