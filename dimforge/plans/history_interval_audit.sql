WITH v AS (
  SELECT patient_id, valid_to,
    lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from, id) AS next_from
  FROM patient_history WHERE valid_from IS NOT NULL
),
per AS (
  SELECT patient_id, count(*)::BIGINT AS versions,
    count(*) FILTER (WHERE valid_to IS NULL)::BIGINT AS open_versions,
    count(*) FILTER (WHERE next_from IS NOT NULL AND valid_to IS NOT NULL AND valid_to < next_from)::BIGINT AS gaps,
    count(*) FILTER (WHERE next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from))::BIGINT AS "overlaps"
  FROM v GROUP BY patient_id
)
SELECT * FROM per WHERE open_versions <> 1 OR gaps > 0 OR "overlaps" > 0
