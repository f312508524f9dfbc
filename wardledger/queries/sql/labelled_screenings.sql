-- uses: first_claims
SELECT DISTINCT screening_id, tool, risk, readmit_30day AS label
FROM screenings JOIN first_claims USING (claim_id)
WHERE tool IS NOT NULL AND risk IS NOT NULL AND readmit_30day IS NOT NULL
