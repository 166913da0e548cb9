-- One row per distinct collections row.
SELECT DISTINCT * FROM collections
