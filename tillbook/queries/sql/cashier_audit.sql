-- uses: reportable_lines, apply_line_edits
WITH flags AS (
  SELECT
    billed_by,
    unnest(['returned', 'discounted', 'free', 'voided']) AS signal,
    unnest([
      units < 0,
      units > 0 AND price::DECIMAL(30, 4) * units - amount >= 1,
      price = 0,
      row_id NOT IN (SELECT row_id FROM apply_line_edits)
    ]) AS applies
  FROM reportable_lines
  WHERE billed_by <> ''
),
tills AS (
  SELECT billed_by, signal, count(*) AS lines, count(*) FILTER (applies) AS cases
  FROM flags GROUP BY billed_by, signal
),
chain AS (SELECT signal, sum(cases) / sum(lines) AS chain_rate FROM tills GROUP BY signal)
SELECT
  tills.*, cases / lines AS rate, chain_rate,
  (cases - lines * chain_rate) / nullif(sqrt(lines * chain_rate * (1 - chain_rate)), 0) AS z_score
FROM tills JOIN chain USING (signal)
