WITH {{judged_uploads}}
SELECT * FROM loaded
