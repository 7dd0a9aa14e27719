-- uses: used_keys
SELECT dim_name, natural_key, min(run_at) AS inferred_at, known_at AS resolved_at, count(*) AS early_rows
FROM used_keys WHERE known_at IS NULL OR run_at < known_at GROUP BY ALL
