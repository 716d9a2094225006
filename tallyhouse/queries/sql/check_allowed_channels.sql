SELECT channel, count(*) AS dimension_rows
FROM $dim_retailers
WHERE (channel IN ('Online', 'Offline')) IS NOT TRUE
GROUP BY channel
