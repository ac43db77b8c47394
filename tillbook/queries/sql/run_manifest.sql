-- uses: report_totals
SELECT tab, '2025-01-01 00:30:00' AS run_at, "rows", cols FROM report_totals
UNION ALL
SELECT 'RunMetadata', '2025-01-01 00:30:00', NULL, NULL
