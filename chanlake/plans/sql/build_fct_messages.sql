WITH
/*lake*/
out AS (SELECT * FROM fct_messages)
SELECT * FROM out
