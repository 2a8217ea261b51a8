-- uses: reconciliation_by_rule
SELECT * EXCLUDE (counts_reversed) FROM reconciliation_by_rule WHERE NOT counts_reversed
