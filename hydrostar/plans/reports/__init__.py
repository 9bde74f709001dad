"""Reports on consumption, faults and anomalies."""
