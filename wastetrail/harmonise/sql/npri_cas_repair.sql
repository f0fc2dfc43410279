SELECT national_substance_id,
    CASE WHEN NOT contains(national_substance_id, 'NA') THEN list_reduce(
        list_reverse(string_split(
            ltrim(regexp_replace(national_substance_id, '^\s+|\s+$', '', 'g'), '0'), '')),
        lambda kept, letter: if(length(kept) IN (1, 4) AND letter <> '-', kept, letter || kept),
        '')
    END AS cas_number,
    count(*) AS report_rows
FROM npri_reports
WHERE national_substance_id IS NOT NULL
GROUP BY national_substance_id
