WITH
/*lake*/
out AS (SELECT file_path, reason FROM lake_verdicts WHERE reason IS NOT NULL)
SELECT * FROM out
