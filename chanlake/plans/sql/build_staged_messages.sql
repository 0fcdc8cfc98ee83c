WITH
/*lake*/
out AS (SELECT * FROM staged)
SELECT * FROM out
