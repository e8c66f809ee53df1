WITH prev AS (
  SELECT r.run_id, r.source_system, r.last_load_before,
         (SELECT p.run_id FROM copy_runs p
           WHERE p.source_system = r.source_system AND p.status = 'Succeeded'
             AND (p.started_at < r.started_at OR (p.started_at = r.started_at AND p.run_id < r.run_id))
           ORDER BY p.started_at DESC, p.run_id DESC LIMIT 1) AS prev_run_id
  FROM copy_runs r
)
SELECT prev.run_id, prev.source_system, prev.last_load_before, prev.prev_run_id, p.last_load_after AS expected_before
FROM prev LEFT JOIN copy_runs p ON p.run_id = prev.prev_run_id
WHERE (prev.prev_run_id IS NULL AND prev.last_load_before <> 'TXN00000')
   OR (prev.prev_run_id IS NOT NULL AND prev.last_load_before IS DISTINCT FROM p.last_load_after)
