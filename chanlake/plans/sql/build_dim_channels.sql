WITH
/*lake*/
out AS (SELECT * FROM dim_channels)
SELECT * FROM out
