"""Loading jobs: feeds into detail tables, plus load-quality reports."""
