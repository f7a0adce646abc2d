"""Jobs that compose operators into scoring runs, data quality runs, loads and exports."""
