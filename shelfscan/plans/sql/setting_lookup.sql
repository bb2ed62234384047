-- The active scan config document, one row even when there is none.
SELECT 'SCAN-UNMATCHED-MATERIALID' AS name,
       (SELECT max(xml) FROM system_setting
        WHERE active AND name = 'SCAN-UNMATCHED-MATERIALID') AS xml
