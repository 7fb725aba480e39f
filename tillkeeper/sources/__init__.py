"""Read source tables, and write results and intermediate tables to shared storage."""
