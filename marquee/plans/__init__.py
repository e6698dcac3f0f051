"""ETL jobs: extracts, warehouse loads, merges, repairs and exports."""
