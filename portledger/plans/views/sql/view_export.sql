-- CSV cannot tell empty text from null.
SELECT CASE WHEN CAST(COLUMNS(*) AS VARCHAR) <> '' THEN COLUMNS(*) END FROM radius_accounting
