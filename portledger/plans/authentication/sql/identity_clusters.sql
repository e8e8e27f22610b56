WITH RECURSIVE pairs AS (
    SELECT DISTINCT upper(regexp_replace(calling_station_id, '^\s+|\s+$|[[:punct:]]', '', 'g')) AS mac,
           split_part(string_split(lower(username), '\')[-1], '@', 1) AS account
    FROM radius_authentications
    WHERE passed = 'Pass' AND authentication_method <> 'mab'
      AND regexp_full_match(mac, '[0-9A-F]{12}') AND account <> ''
), reached(mac, origin) AS (
    SELECT mac, mac FROM pairs
    UNION
    SELECT far.mac, reached.origin
    FROM reached JOIN pairs near USING (mac) JOIN pairs far USING (account)
    WHERE reached.origin < far.mac
), members AS (
    SELECT mac, min(origin) AS "cluster" FROM reached GROUP BY mac
), sizes AS (
    SELECT "cluster", count(DISTINCT mac) AS macs, count(DISTINCT account) AS accounts
    FROM members JOIN pairs USING (mac)
    GROUP BY 1
)
SELECT mac, "cluster", macs, accounts FROM members JOIN sizes USING ("cluster")
