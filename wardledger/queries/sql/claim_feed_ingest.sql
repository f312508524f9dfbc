WITH split AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){14}') AS well_formed,
        [if(text IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, text) FOR text IN
            [if(raw[1] = '"', replace(raw[2:-3], '""', '"'), raw[:-2]) FOR raw IN
                regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),')]] AS fields
    FROM claim_feed
    WHERE line_text NOT IN ('', 'claim_id,patient_id,department,icd10_primary,cpt_code,'
        || 'admission_date,discharge_date,length_of_stay,payer_type,charge_amount,'
        || 'reimbursed_amt,claim_denied,readmit_30day,attending_dept')
), judged AS (
    SELECT *,
        CASE WHEN NOT well_formed THEN 'bad_shape'
             WHEN false IN [regexp_full_match(fields[i], '-?[0-9]+([.][0-9]+)?')
                 FOR i IN [8, 10, 11]]
                 THEN 'bad_number'
             WHEN false IN [fields[i] IN ('0', '1', '0.0', '1.0') FOR i IN [12, 13]] THEN 'bad_flag'
             ELSE 'ok' END AS status,
        if(status = 'ok', fields, NULL) AS kept
    FROM split
)
SELECT
    line_id,
    file_name,
    line_no,
    status,
    kept[1] AS claim_id,
    kept[2] AS patient_id,
    kept[3] AS department,
    kept[4] AS icd10_primary,
    kept[5] AS cpt_code,
    kept[6] AS admission_date,
    kept[7] AS discharge_date,
    kept[8]::DOUBLE AS length_of_stay,
    kept[9] AS payer_type,
    kept[10]::DOUBLE AS charge_amount,
    kept[11]::DOUBLE AS reimbursed_amt,
    kept[12]::DOUBLE::INTEGER AS claim_denied,
    kept[13]::DOUBLE::INTEGER AS readmit_30day,
    kept[14] AS attending_dept
FROM judged
