WITH
/*lake*/
out AS (SELECT * FROM dim_dates)
SELECT * FROM out
